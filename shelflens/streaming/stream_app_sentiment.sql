SELECT app, count(*) AS review_count, avg(sentiment_polarity) AS average_sentiment_polarity
FROM feed_reviews
GROUP BY app
