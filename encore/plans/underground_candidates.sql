-- needs: filled_candidates
SELECT * FROM filled_candidates WHERE popularity < (SELECT avg(popularity) FROM filled_candidates)
