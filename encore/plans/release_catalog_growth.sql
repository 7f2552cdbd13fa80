-- needs: artist_album_rows, album_track_items, base_catalog, backfill_release_weeks
WITH weeks AS (
  SELECT CAST(unnest(generate_series(DATE '2025-03-02', (SELECT CAST(max(fetched_at) AS DATE) - 7 FROM album_responses),
    INTERVAL 7 DAY)) AS DATE) AS week_start),
albums AS (
  SELECT DISTINCT w.week_start, a.album_id FROM weeks w JOIN artist_album_rows a
    ON CAST(a.fetched_at AS DATE) = w.week_start + 7 AND a.release_date >= CAST(w.week_start AS VARCHAR)
    AND a.release_date < CAST(w.week_start + 7 AS VARCHAR)),
found AS (SELECT DISTINCT a.week_start, t.song_id FROM albums a JOIN album_track_items t USING (album_id)
  WHERE t.song_id IS NOT NULL)
SELECT week_start,
  (SELECT count(*) FROM backfill_release_weeks b WHERE b.week_start = w.week_start) AS songs_inserted,
  (SELECT count(*) FROM found f WHERE f.week_start = w.week_start AND (f.song_id IN (SELECT song_id FROM base_catalog)
    OR f.song_id IN (SELECT b.song_id FROM backfill_release_weeks b WHERE b.week_start < f.week_start))) AS songs_present,
  (SELECT count(*) FROM albums a WHERE a.week_start = w.week_start AND a.album_id NOT IN (
    SELECT album_id FROM album_track_responses WHERE status = 200 AND json_valid(body))) AS albums_without_tracks,
  (SELECT count(DISTINCT song_id) FROM base_catalog)
    + (SELECT count(*) FROM backfill_release_weeks b WHERE b.week_start <= w.week_start) AS catalog_songs
FROM weeks w
