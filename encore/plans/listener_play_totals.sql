-- needs: play_facts
SELECT listener, count(*) AS plays FROM play_facts GROUP BY listener
