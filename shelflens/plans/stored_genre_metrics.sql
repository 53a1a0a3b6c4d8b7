WITH sentiment AS (
    SELECT app, avg(polarity_number) FILTER (NOT isnan(polarity_number)) AS app_polarity
    FROM stored_reviews WHERE NOT malformed GROUP BY app
)
SELECT genre, count(*) AS count,
    avg(rating_number) FILTER (NOT isnan(rating_number)) AS average_rating,
    avg(app_polarity) FILTER (NOT isnan(app_polarity)) AS average_sentiment_polarity
FROM (SELECT app, rating_number, unnest(string_split(genres, ';')) AS genre FROM listings)
JOIN sentiment USING (app)
GROUP BY genre
