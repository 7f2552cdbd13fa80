-- needs: artist_album_rows
SELECT artist_id, album_id, release_date, day - CAST(dayofweek(day) AS INTEGER) AS week_start FROM (
  SELECT artist_id, album_id, release_date,
    CASE WHEN length(release_date) = 4 THEN TRY_CAST(release_date || '-01-01' AS DATE) - 1
         WHEN length(release_date) = 7 THEN TRY_CAST(release_date || '-01' AS DATE) - 1
         ELSE TRY_CAST(release_date AS DATE) END AS day
  FROM artist_album_rows
  QUALIFY row_number() OVER (PARTITION BY artist_id, album_id ORDER BY fetched_at DESC, release_date DESC) = 1)
WHERE release_date IS NOT NULL AND release_date >= '2025-03-02'
