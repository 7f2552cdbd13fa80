-- needs: artist_list
SELECT a.artist, coalesce(t.genres, '') AS genres
FROM artist_list a
LEFT JOIN (
  SELECT artist_name, genres FROM (
    SELECT artist_name, fetched_at,
      array_to_string(list_transform(CAST(json_extract(body, '$.toptags.tag') AS JSON[]),
                                     lambda x: coalesce(json_extract_string(x, '$.name'), '')), ';') AS genres
    FROM tag_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body, '$.toptags.tag') = 'ARRAY')
  QUALIFY row_number() OVER (PARTITION BY artist_name ORDER BY fetched_at DESC, genres DESC) = 1
) t ON t.artist_name = a.artist
