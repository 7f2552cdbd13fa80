-- The default group: the three listeners with the most plays, ties by name.
-- needs: play_facts
SELECT listener, k FROM (
  SELECT listener, CAST(row_number() OVER (ORDER BY plays DESC, listener) AS INTEGER) AS k
  FROM (SELECT listener, count(*) AS plays FROM play_facts GROUP BY listener))
WHERE k <= 3
