-- needs: build_features, candidate_pool, discovery_candidates
SELECT * FROM build_features WHERE song_id IN (
  SELECT song_id FROM (SELECT song_id FROM candidate_pool ORDER BY md5('42:' || song_id), song_id LIMIT 20)
  UNION ALL
  SELECT song_id FROM (SELECT song_id FROM discovery_candidates ORDER BY md5('42:' || song_id), song_id LIMIT 10))
