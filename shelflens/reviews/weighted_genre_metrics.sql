WITH rated AS (
    SELECT app, stars, votes
    FROM listings
    WHERE stars IS NOT NULL AND votes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY votes DESC, stars DESC) = 1
), by_app AS (
    SELECT genre, count(*) AS app_count, avg(stars) AS average_rating,
        sum(stars * votes) / nullif(sum(votes), 0) AS weighted_rating
    FROM app_genres LEFT JOIN rated USING (app) GROUP BY genre
), by_review AS (
    SELECT genre, count(polarity) AS scored_reviews, avg(polarity) AS review_polarity
    FROM app_genres LEFT JOIN stored_reviews USING (app) GROUP BY genre
)
SELECT * FROM by_app JOIN by_review USING (genre)
