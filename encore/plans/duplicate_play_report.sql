-- needs: play_facts
SELECT listener, played_at, song_id, count(*) AS copies FROM play_facts
GROUP BY listener, played_at, song_id HAVING count(*) > 1
