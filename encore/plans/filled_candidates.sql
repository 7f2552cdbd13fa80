-- Candidates with missing listener scores filled by the column medians.
-- needs: filter_candidates, score_medians
SELECT c.* REPLACE (coalesce(c.score_1, m.median_1) AS score_1, coalesce(c.score_2, m.median_2) AS score_2,
                    coalesce(c.score_3, m.median_3) AS score_3)
FROM filter_candidates c CROSS JOIN score_medians m
