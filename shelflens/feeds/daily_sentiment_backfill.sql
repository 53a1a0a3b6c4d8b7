SELECT posted_day, count(*) AS review_count, count(DISTINCT app) AS app_count, avg(polarity) AS average_polarity,
    count(*) FILTER (received_at >= TIMESTAMP '2024-06-01') AS added_count
FROM feed_reviews
WHERE posted_at IS NOT NULL
GROUP BY posted_day
