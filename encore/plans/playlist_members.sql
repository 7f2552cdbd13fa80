SELECT DISTINCT playlist_id, song_id FROM (
  SELECT playlist_id, unnest(json_extract_string(body, '$.items[*].track.id')) AS song_id
  FROM playlist_pages WHERE status = 200 AND json_valid(body))
WHERE song_id IS NOT NULL
