-- needs: listener_artist_affinity, default_group
SELECT a.artist_id, max(CASE WHEN g.k = 1 THEN a.affinity END) AS score_1,
       max(CASE WHEN g.k = 2 THEN a.affinity END) AS score_2,
       max(CASE WHEN g.k = 3 THEN a.affinity END) AS score_3
FROM listener_artist_affinity a JOIN default_group g ON g.listener = a.listener
GROUP BY a.artist_id
