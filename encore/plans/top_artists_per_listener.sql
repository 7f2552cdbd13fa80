-- needs: listener_artist_plays
SELECT listener, CAST("rank" AS INTEGER) AS "rank", artist_id, plays FROM (
  SELECT listener, artist_id, plays, row_number() OVER (PARTITION BY listener ORDER BY plays DESC, artist_id) AS "rank"
  FROM listener_artist_plays WHERE artist_id IS NOT NULL)
WHERE "rank" <= 10
