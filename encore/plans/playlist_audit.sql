-- needs: playlist_members
WITH both_ids AS (
  SELECT DISTINCT playlist_id FROM playlist_ledger WHERE playlist_id IN (SELECT playlist_id FROM playlist_members)),
led AS (SELECT DISTINCT playlist_id, song_id FROM playlist_ledger WHERE playlist_id IN (SELECT playlist_id FROM both_ids)),
mem AS (SELECT playlist_id, song_id FROM playlist_members WHERE playlist_id IN (SELECT playlist_id FROM both_ids))
SELECT playlist_id, song_id, 'missing_from_playlist' AS state FROM led l
WHERE NOT EXISTS (SELECT 1 FROM mem m WHERE m.playlist_id = l.playlist_id AND m.song_id = l.song_id)
UNION ALL
SELECT playlist_id, song_id, 'not_in_ledger' AS state FROM mem m
WHERE NOT EXISTS (SELECT 1 FROM led l WHERE l.playlist_id = m.playlist_id AND l.song_id = m.song_id)
