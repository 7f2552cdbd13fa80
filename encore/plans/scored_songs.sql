-- needs: filled_candidates
SELECT *, 0.05 * morning_ratio + 0.05 * afternoon_ratio + 0.3 * night_ratio
          + 0.2 * score_1 + 0.2 * score_2 + 0.2 * score_3 AS score
FROM filled_candidates WHERE is_listened_before
