-- needs: build_catalog, play_facts
SELECT artist_id, title, list_sort(list(song_id)) AS song_ids, count_if(is_listened_before) AS heard,
       CAST(coalesce(sum(plays), 0) AS BIGINT) AS plays
FROM (SELECT song_id, artist_id, is_listened_before,
        upper(regexp_replace(regexp_replace(regexp_replace(song_name, '^\s+|\s+$', '', 'g'), '(?s) (- |\().*$', ''), '^\s+|\s+$', '', 'g')) AS title
      FROM build_catalog)
LEFT JOIN (SELECT song_id, count(*) AS plays FROM play_facts GROUP BY song_id) USING (song_id)
WHERE artist_id IS NOT NULL AND title <> ''
GROUP BY artist_id, title HAVING count(*) >= 2
