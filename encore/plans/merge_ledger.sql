-- needs: playlist_delta
SELECT DISTINCT playlist_id, song_id FROM (
  SELECT playlist_id, song_id FROM playlist_ledger
  UNION ALL SELECT playlist_id, song_id FROM playlist_delta
  UNION ALL SELECT playlist_id, song_id FROM playlist_queue
            WHERE playlist_id NOT IN (SELECT playlist_id FROM playlist_ledger))
