-- needs: timed_plays
WITH plays AS (
  SELECT listener, played_at, song_id, max(ms_played) AS ms, year(played_at) AS y,
    year(min(played_at) OVER (PARTITION BY listener, song_id)) AS first_year
  FROM timed_plays GROUP BY listener, played_at, song_id),
favourites AS (
  SELECT listener, y, song_id FROM plays GROUP BY listener, y, song_id
  QUALIFY row_number() OVER (PARTITION BY listener, y ORDER BY count(*) DESC, song_id) = 1)
SELECT p.listener, CAST(p.y AS INTEGER) AS year, count(*) AS plays, sum(ms) / 60000 AS minutes,
  count(DISTINCT p.song_id) AS songs, count(DISTINCT p.song_id) FILTER (first_year = p.y) AS new_songs,
  any_value(f.song_id) AS top_song_id
FROM plays p JOIN favourites f ON f.listener = p.listener AND f.y = p.y GROUP BY p.listener, p.y
