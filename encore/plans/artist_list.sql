-- needs: heard_songs
SELECT DISTINCT artist FROM heard_songs WHERE artist IS NOT NULL
