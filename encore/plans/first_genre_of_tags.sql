-- needs: tag_artists
SELECT artist, genres,
  list_filter(
    list_transform(regexp_split_to_array(lower(regexp_replace(genres, '\[\d+\]', '', 'g')), '[,;]'),
                   lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
    lambda x: x <> '')[1] AS main_genre
FROM tag_artists
