-- needs: first_genre_of_tags
SELECT DISTINCT main_genre FROM first_genre_of_tags WHERE main_genre IS NOT NULL
