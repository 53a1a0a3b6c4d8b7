-- Each app's mean polarity over the delivered reviews without a malformed score.
SELECT app, avg(polarity_number) AS average_sentiment_polarity
FROM typed_reviews
WHERE source = 'delivered' AND NOT malformed
GROUP BY app
