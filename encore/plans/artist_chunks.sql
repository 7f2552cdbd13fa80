-- needs: artist_list
SELECT artist, CAST((row_number() OVER (ORDER BY artist) - 1) // 15 AS INTEGER) AS chunk_id FROM artist_list
