WITH calls AS (
  SELECT 'track' AS source, request_key AS lookup_key, status, fetched_at, status = 200 AND json_valid(body) AS ok FROM track_responses
  UNION ALL SELECT 'tag', artist_name, status, fetched_at, status = 200 AND json_valid(body) FROM tag_responses
  UNION ALL SELECT 'album', artist_external_id, status, fetched_at, status = 200 AND json_valid(body) FROM album_responses
  UNION ALL SELECT 'album_tracks', album_id, status, fetched_at, status = 200 AND json_valid(body) FROM album_track_responses)
SELECT source, lookup_key, (list(status ORDER BY fetched_at DESC, status DESC))[1] AS last_status,
       CASE WHEN bool_or(status = 200) THEN 'bad_body' ELSE 'http_error' END AS reason,
       count(*) AS attempts
FROM calls GROUP BY source, lookup_key HAVING NOT bool_or(ok)
