SELECT app, translated_review, sentiment, polarity, genres, rating, app_polarity
FROM stored_reviews
LEFT JOIN (SELECT app, list(genre ORDER BY genre) AS genres FROM app_genres GROUP BY app) USING (app)
LEFT JOIN (SELECT app, max(stars) AS rating FROM listings GROUP BY app) USING (app)
LEFT JOIN app_polarities USING (app)
