-- needs: build_features
SELECT * FROM build_features WHERE skipped_ratio < 0.5 AND genre_name = 'alternative'
