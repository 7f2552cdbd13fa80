-- The weekly run of the latest week that brought new songs, against the catalog left by earlier weeks.
-- needs: artist_album_rows, album_track_items, base_catalog, backfill_release_weeks
WITH wk AS (SELECT max(week_start) AS s FROM backfill_release_weeks),
win AS (
  SELECT DISTINCT a.artist_id, a.album_id, a.album_name, a.release_date
  FROM artist_album_rows a, wk
  WHERE CAST(a.fetched_at AS DATE) = wk.s + 7
    AND a.release_date >= CAST(wk.s AS VARCHAR) AND a.release_date < CAST(wk.s + 7 AS VARCHAR)),
tracks AS (
  SELECT t.song_id, t.song_name, w.artist_id, w.album_name AS album, w.album_id, t.duration_ms, t.explicit,
         t.popularity, w.release_date, false AS is_listened_before, t.track_pos
  FROM win w JOIN album_track_items t ON t.album_id = w.album_id)
SELECT song_id, song_name, artist_id, album, album_id, duration_ms, explicit, popularity, release_date,
       is_listened_before
FROM tracks
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM base_catalog)
  AND song_id NOT IN (SELECT b.song_id FROM backfill_release_weeks b, wk WHERE b.week_start < wk.s)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY release_date, album_id, track_pos, song_name, artist_id) = 1
