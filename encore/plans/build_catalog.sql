-- needs: base_catalog, backfill_release_weeks
SELECT * FROM base_catalog
UNION ALL
SELECT song_id, song_name, artist_id, album, album_id, duration_ms, explicit, popularity, release_date,
       is_listened_before
FROM backfill_release_weeks
