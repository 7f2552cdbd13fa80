-- Per group and pair of members, the songs both played and the share of each one's plays on them.
-- needs: play_facts
WITH members AS (
  SELECT DISTINCT group_id, listener FROM (
    SELECT group_id, trim(unnest(members), E' \t\n\r') AS listener FROM group_requests)
  WHERE listener IN (SELECT listener FROM play_facts)),
pairs AS (
  SELECT a.group_id, a.listener AS listener_a, b.listener AS listener_b
  FROM members a JOIN members b ON a.group_id = b.group_id AND a.listener < b.listener)
SELECT group_id, listener_a, listener_b,
       (SELECT count(DISTINCT song_id) FROM play_facts p WHERE p.listener = listener_a
          AND song_id IN (SELECT song_id FROM play_facts q WHERE q.listener = listener_b)) AS shared_songs,
       (SELECT avg(CAST(song_id IN (SELECT song_id FROM play_facts q WHERE q.listener = listener_b) AS INTEGER))
          FROM play_facts p WHERE p.listener = listener_a) AS share_a,
       (SELECT avg(CAST(song_id IN (SELECT song_id FROM play_facts q WHERE q.listener = listener_a) AS INTEGER))
          FROM play_facts p WHERE p.listener = listener_b) AS share_b
FROM pairs
