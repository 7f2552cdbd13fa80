-- needs: scored_songs
SELECT song_id, artist_id, score,
       CAST(row_number() OVER (ORDER BY round(score, 9) DESC, song_id) AS INTEGER) AS "rank"
FROM (SELECT * FROM scored_songs
      QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY round(score, 9) DESC, song_id) <= 15)
ORDER BY round(score, 9) DESC, song_id
LIMIT 100
