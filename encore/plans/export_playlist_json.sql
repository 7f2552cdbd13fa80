-- needs: recommend_playlist
SELECT coalesce(CAST(to_json(list_sort(list(song_id))) AS VARCHAR), '[]') AS song_ids_json FROM recommend_playlist
