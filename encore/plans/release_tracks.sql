-- needs: releases_in_window, album_track_items
SELECT t.song_id, t.song_name, w.artist_id, w.album_name AS album, w.album_id, t.duration_ms, t.explicit,
       t.popularity, w.release_date, false AS is_listened_before, t.track_pos
FROM releases_in_window w JOIN album_track_items t ON t.album_id = w.album_id
