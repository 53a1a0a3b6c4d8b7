SELECT main_category AS category, app_type, content_rating, count(*) AS listing_count,
    count(DISTINCT app) AS app_count, avg(stars) AS average_rating, avg(app_polarity) AS average_sentiment_polarity
FROM listings LEFT JOIN app_polarities USING (app)
GROUP BY CUBE (main_category, app_type, content_rating)
HAVING count(*) > 0
