SELECT app, avg(polarity_number) AS average_sentiment_polarity
FROM typed_reviews
WHERE source = 'delivered'
GROUP BY app
