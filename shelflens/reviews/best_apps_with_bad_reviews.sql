SELECT app, rating, count(polarity) AS scored_count, count(*) FILTER (polarity < 0) AS negative_count,
    avg(polarity) AS average_polarity
FROM (SELECT app, max(stars) AS rating FROM listings GROUP BY app)
JOIN stored_reviews USING (app)
GROUP BY app, rating
HAVING rating >= 4.0 AND scored_count >= 3 AND negative_count > scored_count / 2
