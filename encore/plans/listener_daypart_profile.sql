-- needs: play_facts
SELECT listener, plays, morning_ratio, afternoon_ratio, night_ratio, skipped_ratio FROM (
  SELECT listener, count(*) AS plays,
  CAST(count(*) FILTER (WHERE skipped) AS DOUBLE) / count(*) AS skipped_ratio,
  CAST(count(*) FILTER (WHERE hour(played_at) BETWEEN 10 AND 17) AS DOUBLE) / count(*) AS morning_ratio,
  CAST(count(*) FILTER (WHERE hour(played_at) BETWEEN 18 AND 23) AS DOUBLE) / count(*) AS afternoon_ratio,
  CAST(count(*) FILTER (WHERE hour(played_at) < 10) AS DOUBLE) / count(*) AS night_ratio
  FROM play_facts GROUP BY listener)
