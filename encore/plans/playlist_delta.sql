SELECT q.playlist_id, q.pos, q.song_id FROM playlist_queue q
WHERE q.playlist_id IN (SELECT playlist_id FROM playlist_ledger)
  AND NOT EXISTS (SELECT 1 FROM playlist_ledger l WHERE l.playlist_id = q.playlist_id AND l.song_id = q.song_id)
