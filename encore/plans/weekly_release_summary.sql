-- needs: release_week_assignment
SELECT week_start, count(DISTINCT artist_id) AS artists, count(*) AS albums
FROM release_week_assignment GROUP BY week_start
