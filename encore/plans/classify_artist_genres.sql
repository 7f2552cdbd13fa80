-- needs: first_genre_of_tags, genre_predictions
SELECT f.artist, f.genres, f.main_genre, p.predicted_genre
FROM first_genre_of_tags f LEFT JOIN genre_predictions p ON p.main_genre = f.main_genre
