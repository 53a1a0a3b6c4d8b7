SELECT app, count(*) AS scored_count, count(review_id) AS feed_count, avg(polarity) AS average_sentiment_polarity
FROM (
    SELECT app, polarity, review_id FROM feed_reviews
    UNION ALL
    SELECT app, polarity, NULL FROM stored_reviews
)
WHERE app IS NOT NULL AND polarity IS NOT NULL
GROUP BY app
