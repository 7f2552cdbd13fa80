-- needs: play_facts
SELECT listener, CAST(date_trunc('month', played_at) AS DATE) AS month, count(*) AS plays,
       count(*) FILTER (WHERE skipped) AS skipped_plays
FROM play_facts GROUP BY listener, CAST(date_trunc('month', played_at) AS DATE)
