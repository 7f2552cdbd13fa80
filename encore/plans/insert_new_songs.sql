-- needs: release_tracks, build_catalog
SELECT song_id, song_name, artist_id, album, album_id, duration_ms, explicit, popularity, release_date,
       is_listened_before
FROM release_tracks
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM build_catalog)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY release_date, album_id, track_pos, song_name, artist_id) = 1
