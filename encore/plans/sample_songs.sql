-- needs: candidate_pool
SELECT song_id FROM candidate_pool ORDER BY md5('42:' || song_id), song_id LIMIT 20
