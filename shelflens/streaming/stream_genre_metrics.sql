WITH entries AS (
    SELECT app, rating_number, unnest(string_split(genres, ';')) AS genre
    FROM latest_crawls WHERE NOT removed AND complete
), sentiment AS (
    SELECT app, avg(sentiment_polarity) AS app_polarity FROM feed_reviews GROUP BY app
)
SELECT genre, count(*) AS count, avg(rating_number) AS average_rating, avg(app_polarity) AS average_sentiment_polarity
FROM entries JOIN sentiment USING (app)
GROUP BY genre
