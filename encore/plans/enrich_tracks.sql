-- needs: heard_songs
SELECT song_id, song_name, artist, album, album_id, duration_ms, explicit, popularity, release_date FROM (
  SELECT request_key AS song_id,
    json_extract_string(body, '$.name') AS song_name,
    json_extract_string(body, '$.artists[0].name') AS artist,
    json_extract_string(body, '$.album.name') AS album,
    json_extract_string(body, '$.album.id') AS album_id,
    TRY_CAST(json_extract(body, '$.duration_ms') AS BIGINT) AS duration_ms,
    TRY_CAST(json_extract(body, '$.explicit') AS BOOLEAN) AS explicit,
    TRY_CAST(json_extract(body, '$.popularity') AS INTEGER) AS popularity,
    json_extract_string(body, '$.album.release_date') AS release_date,
    CASE WHEN json_type(body, '$.artists') = 'ARRAY' THEN json_array_length(body, '$.artists') ELSE 0 END AS n_artists
  FROM track_responses
  WHERE status = 200 AND json_valid(body) AND request_key IN (SELECT song_id FROM heard_songs)
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC) = 1)
WHERE song_name IS NOT NULL AND album IS NOT NULL AND duration_ms IS NOT NULL
  AND popularity IS NOT NULL AND n_artists > 0
