-- The rebuilt catalog before stored weekly releases are re-applied.
-- needs: enrich_tracks, resolve_song_artists, heard_songs
SELECT t.song_id, t.song_name, r.artist_id, t.album, t.album_id, t.duration_ms, t.explicit, t.popularity,
       t.release_date, t.song_id IN (SELECT song_id FROM heard_songs) AS is_listened_before
FROM enrich_tracks t LEFT JOIN resolve_song_artists r ON r.song_id = t.song_id
