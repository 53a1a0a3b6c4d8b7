SELECT app, count(*) AS review_count,
    count(*) FILTER (sentiment = 'Positive') AS positive_count,
    count(*) FILTER (sentiment = 'Neutral') AS neutral_count,
    count(*) FILTER (sentiment = 'Negative') AS negative_count,
    count(polarity) AS scored_count, avg(polarity) AS average_polarity,
    min(polarity) AS min_polarity, max(polarity) AS max_polarity,
    stddev_samp(polarity) AS polarity_stddev, avg(subjectivity) AS average_subjectivity
FROM stored_reviews
GROUP BY app
