-- Default window: everything released since the first weekly run.
-- needs: artist_album_rows
SELECT DISTINCT artist_id, album_id, album_name, release_date FROM artist_album_rows
WHERE release_date >= '2025-03-02' AND release_date < '9999-12-31'
