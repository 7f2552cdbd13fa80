-- needs: clean_history
SELECT song_id, song_name, artist, album FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
    ORDER BY played_at, song_name NULLS FIRST, artist NULLS FIRST, album NULLS FIRST) AS rn
  FROM clean_history)
WHERE rn = 1
