-- Lexical zero-shot label of each distinct main genre: a label found as whole words wins,
-- then the smallest edit distance, then the label's position.
-- needs: distinct_first_genres
SELECT main_genre, genre_name AS predicted_genre FROM (
  SELECT g.main_genre, l.genre_name,
    row_number() OVER (PARTITION BY g.main_genre ORDER BY
      CASE WHEN instr(' ' || g.words || ' ', ' ' || l.genre_name || ' ') > 0 THEN 0 ELSE 1 END,
      levenshtein(g.words, l.genre_name), l.genre_id) AS rn
  FROM (SELECT main_genre, trim(regexp_replace(lower(main_genre), '[^\p{L}\p{N}&]+', ' ', 'g')) AS words
        FROM distinct_first_genres) g
  CROSS JOIN genre_labels l)
WHERE rn = 1
