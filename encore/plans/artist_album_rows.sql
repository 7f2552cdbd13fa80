SELECT artist_id, fetched_at, CAST(pos AS INTEGER) AS pos,
  json_extract_string(body, '$.items[' || pos || '].id') AS album_id,
  json_extract_string(body, '$.items[' || pos || '].name') AS album_name,
  json_extract_string(body, '$.items[' || pos || '].release_date') AS release_date
FROM (
  SELECT f.artist_id, timezone('UTC', r.fetched_at) AS fetched_at, r.body,
    unnest(range(CAST(CASE WHEN json_type(r.body, '$.items') = 'ARRAY' THEN json_array_length(r.body, '$.items') ELSE 0 END AS BIGINT))) AS pos
  FROM (SELECT DISTINCT artist_external_id, status, fetched_at, body FROM album_responses
        WHERE status = 200 AND json_valid(body)) r
  JOIN followed_artists f ON f.external_id = r.artist_external_id)
WHERE pos < 50
