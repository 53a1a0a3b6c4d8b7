WITH classed AS (
    SELECT app, sentiment,
        CASE
            WHEN polarity IS NULL THEN 'missing'
            WHEN polarity NOT BETWEEN -1 AND 1 THEN 'out_of_range'
            WHEN polarity < 0 THEN 'negative'
            WHEN polarity = 0 THEN 'zero'
            ELSE 'positive'
        END AS polarity_class
    FROM stored_reviews
)
SELECT sentiment, polarity_class, count(*) AS review_count, count(DISTINCT app) AS app_count,
    count(*) / sum(count(*)) OVER (PARTITION BY sentiment) AS label_share,
    concat(sentiment, '/', polarity_class) IN ('Positive/positive', 'Neutral/zero', 'Negative/negative') AS agrees
FROM classed
GROUP BY sentiment, polarity_class
