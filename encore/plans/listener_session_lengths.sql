-- needs: timed_plays
WITH cut AS (
  SELECT *, coalesce(played_at - lag(played_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM timed_plays WINDOW w AS (PARTITION BY listener ORDER BY played_at)),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY listener ORDER BY played_at) AS session FROM cut),
sessions AS (
  SELECT listener, (epoch_ms(max(played_at)) - min(epoch_ms(played_at) - ms_played)) / 60000 AS minutes
  FROM numbered GROUP BY listener, session)
SELECT listener, count(*) AS sessions, median(minutes) AS median_minutes FROM sessions GROUP BY listener
