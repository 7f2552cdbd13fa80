-- needs: build_features, candidate_pool
SELECT * FROM build_features
WHERE is_listened_before = false
  AND artist_id IN (SELECT artist_id FROM candidate_pool WHERE artist_id IS NOT NULL)
ORDER BY md5('42:' || song_id), song_id
LIMIT 1000
