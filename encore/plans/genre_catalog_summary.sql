-- needs: build_catalog, build_genre_dimensions
SELECT gl.genre_name, count(DISTINCT s.artist_id) AS artists, count(*) AS songs,
       count(*) FILTER (WHERE coalesce(s.is_listened_before, false)) AS heard_songs,
       count(*) FILTER (WHERE NOT coalesce(s.is_listened_before, false)) AS unheard_songs
FROM build_catalog s
LEFT JOIN build_genre_dimensions d ON d.artist_id = s.artist_id
LEFT JOIN genre_labels gl ON gl.genre_id = d.genre_id
GROUP BY gl.genre_name
