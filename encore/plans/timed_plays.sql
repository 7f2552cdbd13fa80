-- Clean plays with their playing time.
SELECT regexp_extract(split_part(source_path, '/', 1), '(\S+)\s*$', 1) AS listener,
  strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS played_at, replace(spotify_track_uri, 'spotify:track:', '') AS song_id, ms_played
FROM listening_history
WHERE len(string_split(source_path, '/')) = 2
  AND contains(lower(split_part(source_path, '/', 2)), 'audio')
  AND ends_with(lower(split_part(source_path, '/', 2)), '.json')
  AND spotify_track_uri IS NOT NULL
