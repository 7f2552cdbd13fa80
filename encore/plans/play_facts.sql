-- needs: clean_history
SELECT played_at, song_id, listener, skipped FROM clean_history
