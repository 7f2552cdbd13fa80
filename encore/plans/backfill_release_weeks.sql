-- needs: artist_album_rows, album_track_items, base_catalog
WITH runs AS (
  SELECT DISTINCT CAST(fetched_at AS DATE) - 7 AS week_start, artist_id, album_id, album_name, release_date
  FROM artist_album_rows
  WHERE CAST(fetched_at AS DATE) >= DATE '2025-03-09'
    AND (CAST(fetched_at AS DATE) - DATE '2025-03-09') % 7 = 0
    AND release_date >= CAST(CAST(fetched_at AS DATE) - 7 AS VARCHAR)
    AND release_date < CAST(CAST(fetched_at AS DATE) AS VARCHAR)),
candidates AS (
  SELECT t.song_id, t.song_name, r.artist_id, r.album_name AS album, r.album_id, t.duration_ms, t.explicit,
         t.popularity, r.release_date, false AS is_listened_before, t.track_pos, r.week_start
  FROM runs r JOIN album_track_items t ON t.album_id = r.album_id)
SELECT song_id, song_name, artist_id, album, album_id, duration_ms, explicit, popularity, release_date,
       is_listened_before, week_start
FROM candidates
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM base_catalog)
QUALIFY row_number() OVER (PARTITION BY song_id
  ORDER BY week_start, release_date, album_id, track_pos, song_name, artist_id) = 1
