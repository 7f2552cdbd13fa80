-- needs: play_facts, build_catalog
SELECT p.listener, s.artist_id, count(*) AS plays
FROM play_facts p JOIN build_catalog s ON s.song_id = p.song_id
GROUP BY p.listener, s.artist_id
