WITH used AS (
    SELECT *, row_number() OVER (
        PARTITION BY app, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity) = 1 AS is_first
    FROM stored_reviews WHERE app IS NOT NULL AND polarity IS NOT NULL
)
SELECT app, count(*) AS review_count, avg(polarity) AS average_polarity,
    count(*) FILTER (is_first) AS distinct_count, avg(polarity) FILTER (is_first) AS distinct_average_polarity
FROM used
GROUP BY app
