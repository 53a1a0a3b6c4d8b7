SELECT genre, posted_day, count(*) AS review_count, count(*) FILTER (polarity < 0) AS negative_count,
    avg(polarity) AS average_polarity
FROM dated_scores JOIN app_genres USING (app)
WHERE received_at <= posted_at + INTERVAL 168 HOURS
GROUP BY genre, posted_day
