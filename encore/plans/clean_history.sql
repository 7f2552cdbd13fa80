-- Clean plays: rows of audio export files exactly one folder deep that have a track URI.
SELECT
  strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS played_at,
  replace(spotify_track_uri, 'spotify:track:', '') AS song_id,
  master_metadata_track_name AS song_name,
  master_metadata_album_artist_name AS artist,
  master_metadata_album_album_name AS album,
  skipped,
  regexp_extract(split_part(source_path, '/', 1), '(\S+)\s*$', 1) AS listener
FROM listening_history
WHERE len(string_split(source_path, '/')) = 2
  AND contains(lower(split_part(source_path, '/', 2)), 'audio')
  AND ends_with(lower(split_part(source_path, '/', 2)), '.json')
  AND spotify_track_uri IS NOT NULL
