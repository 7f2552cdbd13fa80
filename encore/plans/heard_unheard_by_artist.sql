-- needs: build_catalog
SELECT artist_id, count(*) FILTER (WHERE coalesce(is_listened_before, false)) AS heard_songs,
       count(*) FILTER (WHERE NOT coalesce(is_listened_before, false)) AS unheard_songs
FROM build_catalog GROUP BY artist_id
