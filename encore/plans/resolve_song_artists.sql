-- needs: enrich_tracks, build_genre_dimensions
SELECT t.song_id, t.artist, d.artist_id
FROM enrich_tracks t LEFT JOIN build_genre_dimensions d ON upper(regexp_replace(t.artist, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(d.artist_name, '^\s+|\s+$', '', 'g'))
