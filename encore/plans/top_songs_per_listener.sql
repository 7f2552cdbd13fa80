-- needs: play_facts
SELECT listener, CAST("rank" AS INTEGER) AS "rank", song_id, plays FROM (
  SELECT listener, song_id, plays, row_number() OVER (PARTITION BY listener ORDER BY plays DESC, song_id) AS "rank"
  FROM (SELECT listener, song_id, count(*) AS plays FROM play_facts GROUP BY listener, song_id))
WHERE "rank" <= 10
