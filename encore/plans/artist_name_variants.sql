-- needs: artist_list
SELECT upper(regexp_replace(artist, '^\s+|\s+$', '', 'g')) AS normal_name, CAST(count(*) AS INTEGER) AS variants, list_sort(list(artist)) AS names
FROM artist_list GROUP BY 1 HAVING count(*) >= 2
