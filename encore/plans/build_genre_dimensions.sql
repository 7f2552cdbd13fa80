-- needs: classify_artist_genres
SELECT coalesce(fa.followed_id, CAST('0x' || substr(md5(c.normal), 1, 15) AS BIGINT)) AS artist_id,
       c.artist AS artist_name, CAST(gl.genre_id AS INTEGER) AS genre_id
FROM (SELECT upper(regexp_replace(artist, '^\s+|\s+$', '', 'g')) AS normal, artist, predicted_genre FROM classify_artist_genres
      QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(artist, '^\s+|\s+$', '', 'g')) ORDER BY artist) = 1) c
LEFT JOIN (SELECT upper(regexp_replace(artist_name, '^\s+|\s+$', '', 'g')) AS normal, min(artist_id) AS followed_id
           FROM followed_artists GROUP BY 1) fa ON fa.normal = c.normal
LEFT JOIN genre_labels gl ON gl.genre_name = c.predicted_genre
