SELECT reason, count(*) AS "rows" FROM (
  SELECT CASE
    WHEN len(string_split(source_path, '/')) <> 2 THEN 'wrong_depth'
    WHEN NOT (contains(lower(split_part(source_path, '/', 2)), 'audio')
              AND ends_with(lower(split_part(source_path, '/', 2)), '.json')) THEN 'not_audio_file'
    WHEN spotify_track_uri IS NULL THEN 'no_track_uri'
    ELSE 'kept' END AS reason
  FROM listening_history)
GROUP BY reason
