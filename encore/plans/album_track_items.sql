-- Track items of each album's latest usable track listing.
SELECT album_id, CAST(p AS INTEGER) AS track_pos,
  json_extract_string(body, '$.items[' || p || '].id') AS song_id,
  json_extract_string(body, '$.items[' || p || '].name') AS song_name,
  TRY_CAST(json_extract(body, '$.items[' || p || '].duration_ms') AS BIGINT) AS duration_ms,
  TRY_CAST(json_extract(body, '$.items[' || p || '].explicit') AS BOOLEAN) AS explicit,
  TRY_CAST(json_extract(body, '$.items[' || p || '].popularity') AS INTEGER) AS popularity
FROM (
  SELECT album_id, body,
    unnest(range(CAST(CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') ELSE 0 END AS BIGINT))) AS p
  FROM (SELECT album_id, body FROM (SELECT DISTINCT * FROM album_track_responses WHERE status = 200 AND json_valid(body))
        QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, body DESC) = 1))
WHERE p < 50
