WITH sentiment AS (
    SELECT app, avg(polarity_number) AS average_sentiment_polarity
    FROM stored_reviews WHERE NOT malformed GROUP BY app
)
SELECT unnest(string_split(genres, ';')) AS genre, app, rating_number AS rating, average_sentiment_polarity
FROM listings JOIN sentiment USING (app)
