-- needs: playlist_delta
SELECT playlist_id, pos, 'spotify:track:' || song_id AS track_uri FROM (
  SELECT playlist_id, pos, song_id FROM playlist_queue WHERE playlist_id NOT IN (SELECT playlist_id FROM playlist_ledger)
  UNION ALL SELECT playlist_id, pos, song_id FROM playlist_delta)
