-- needs: play_facts, build_catalog, build_genre_dimensions
SELECT listener, genre_name, plays, CAST(plays AS DOUBLE) / sum(plays) OVER (PARTITION BY listener) AS share FROM (
  SELECT p.listener, gl.genre_name, count(*) AS plays
  FROM play_facts p JOIN build_catalog s ON s.song_id = p.song_id
  LEFT JOIN build_genre_dimensions d ON d.artist_id = s.artist_id
  LEFT JOIN genre_labels gl ON gl.genre_id = d.genre_id
  GROUP BY p.listener, gl.genre_name)
