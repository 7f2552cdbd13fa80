-- needs: listener_artist_plays, default_group
SELECT a.artist_id, max(CASE WHEN g.k = 1 THEN a.plays END) AS plays_1,
       max(CASE WHEN g.k = 2 THEN a.plays END) AS plays_2,
       max(CASE WHEN g.k = 3 THEN a.plays END) AS plays_3
FROM listener_artist_plays a JOIN default_group g ON g.listener = a.listener
WHERE a.artist_id IS NOT NULL
GROUP BY a.artist_id HAVING count(*) = 3
