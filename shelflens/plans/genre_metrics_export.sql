SELECT genre, count(*) AS count, avg(rating) AS average_rating,
    avg(average_sentiment_polarity) AS average_sentiment_polarity
FROM (SELECT app, rating, unnest(genres) AS genre FROM delivered_catalogue)
JOIN delivered_sentiment USING (app)
GROUP BY genre
