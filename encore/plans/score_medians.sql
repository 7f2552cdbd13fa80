-- needs: filter_candidates
SELECT coalesce(median(score_1), 0.0) AS median_1, coalesce(median(score_2), 0.0) AS median_2,
       coalesce(median(score_3), 0.0) AS median_3
FROM filter_candidates
