SELECT genre, count(*) AS review_count, quantile_cont(polarity, 0.25) AS q1,
    quantile_cont(polarity, 0.5) AS median, quantile_cont(polarity, 0.75) AS q3
FROM stored_reviews JOIN app_genres USING (app)
WHERE polarity IS NOT NULL
GROUP BY genre
