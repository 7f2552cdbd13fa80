-- needs: play_facts, build_catalog, build_genre_dimensions, default_group
WITH gplays AS (SELECT * FROM play_facts WHERE listener IN (SELECT listener FROM default_group)),
stats AS (SELECT song_id, CAST(count(*) FILTER (WHERE skipped) AS DOUBLE) / count(*) AS skipped_ratio,
  CAST(count(*) FILTER (WHERE hour(played_at) BETWEEN 10 AND 17) AS DOUBLE) / count(*) AS morning_ratio,
  CAST(count(*) FILTER (WHERE hour(played_at) BETWEEN 18 AND 23) AS DOUBLE) / count(*) AS afternoon_ratio,
  CAST(count(*) FILTER (WHERE hour(played_at) < 10) AS DOUBLE) / count(*) AS night_ratio FROM gplays GROUP BY song_id),
gap AS (SELECT p.listener, s.artist_id, count(*) AS plays
        FROM gplays p JOIN build_catalog s ON s.song_id = p.song_id GROUP BY p.listener, s.artist_id),
gtot AS (SELECT listener, count(*) AS plays FROM gplays GROUP BY listener),
gaff AS (SELECT listener, artist_id, share,
  CASE WHEN max(share) OVER w = min(share) OVER w THEN 1.0
       ELSE (share - min(share) OVER w) / (max(share) OVER w - min(share) OVER w) END AS affinity
FROM (SELECT a.listener, a.artist_id, CAST(a.plays AS DOUBLE) / t.plays AS share
      FROM gap a JOIN gtot t ON t.listener = a.listener)
WINDOW w AS (PARTITION BY listener)),
wide AS (SELECT a.artist_id, max(CASE WHEN g.k = 1 THEN a.affinity END) AS score_1,
       max(CASE WHEN g.k = 2 THEN a.affinity END) AS score_2,
       max(CASE WHEN g.k = 3 THEN a.affinity END) AS score_3
         FROM gaff a JOIN default_group g ON g.listener = a.listener
         WHERE a.artist_id IS NOT NULL GROUP BY a.artist_id)
SELECT s.song_id, s.song_name, s.artist_id, d.genre_id, gl.genre_name, s.popularity, s.release_date,
       s.is_listened_before, st.skipped_ratio, st.morning_ratio, st.afternoon_ratio, st.night_ratio,
       w.score_1, w.score_2, w.score_3
FROM build_catalog s
LEFT JOIN build_genre_dimensions d ON d.artist_id = s.artist_id
LEFT JOIN genre_labels gl ON gl.genre_id = d.genre_id
LEFT JOIN stats st ON st.song_id = s.song_id
LEFT JOIN wide w ON w.artist_id = s.artist_id
