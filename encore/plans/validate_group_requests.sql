-- needs: play_facts
WITH m AS (
  SELECT DISTINCT request_id, regexp_replace(member, '^\s+|\s+$', '', 'g') AS member
  FROM (SELECT request_id, unnest(members) AS member FROM group_requests)),
known AS (
  SELECT request_id, count(DISTINCT member) AS known FROM m
  WHERE member IN (SELECT listener FROM play_facts) GROUP BY request_id),
checked AS (
  SELECT r.request_id, CAST(coalesce(k.known, 0) AS INTEGER) AS known_members,
    CASE WHEN NOT coalesce(lower(regexp_replace(r.time_of_day, '^\s+|\s+$', '', 'g')) IN ('morning', 'afternoon', 'night'), false)
           THEN 'bad_time_of_day'
         WHEN r.genre IS NOT NULL
           AND lower(regexp_replace(r.genre, '^\s+|\s+$', '', 'g')) NOT IN (SELECT genre_name FROM genre_labels)
           THEN 'unknown_genre'
         WHEN coalesce(k.known, 0) = 0 THEN 'no_known_member' END AS reason
  FROM group_requests r LEFT JOIN known k ON k.request_id = r.request_id)
SELECT request_id, reason IS NULL AS valid, reason, known_members FROM checked
