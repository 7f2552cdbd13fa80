-- needs: heard_songs, enrich_tracks, artist_list, release_week_assignment, play_facts
SELECT 'track' AS source, song_id AS lookup_key,
       (SELECT count(*) FROM track_responses r WHERE r.request_key = h.song_id) AS attempts,
       (SELECT count(*) FROM play_facts p WHERE p.song_id = h.song_id) AS plays
FROM heard_songs h WHERE NOT contains(song_id, ':') AND song_id NOT IN (SELECT song_id FROM enrich_tracks)
UNION ALL
SELECT 'tag', artist, (SELECT count(*) FROM tag_responses r WHERE r.artist_name = a.artist),
       (SELECT count(*) FROM play_facts p JOIN heard_songs h ON h.song_id = p.song_id WHERE h.artist = a.artist)
FROM artist_list a
WHERE artist NOT IN (SELECT artist_name FROM tag_responses
                     WHERE status = 200 AND json_valid(body) AND json_type(body, '$.toptags.tag') = 'ARRAY')
UNION ALL
SELECT 'album_tracks', album_id, (SELECT count(*) FROM album_track_responses r WHERE r.album_id = w.album_id), 0
FROM (SELECT DISTINCT album_id FROM release_week_assignment WHERE album_id IS NOT NULL) w
WHERE album_id NOT IN (SELECT album_id FROM album_track_responses WHERE status = 200 AND json_valid(body))
