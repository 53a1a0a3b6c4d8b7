WITH times AS (
    SELECT crawled_at AS time FROM app_feed UNION ALL SELECT posted_at FROM review_feed
), starts AS (
    SELECT unnest(generate_series(date_trunc('month', min(time)), max(time), INTERVAL 1 MONTH)) AS start FROM times
), months AS (
    SELECT start::DATE AS month, start + INTERVAL 1 MONTH AS month_end FROM starts
), latest AS (
    SELECT * FROM months JOIN crawls ON crawled_at < month_end
    QUALIFY row_number() OVER (PARTITION BY month, app ORDER BY crawled_at DESC, crawl_id DESC) = 1
), entries AS (
    SELECT month, app, stars, unnest(list_distinct(string_split(genres, ';'))) AS genre
    FROM latest WHERE NOT removed AND complete
), sentiment AS (
    SELECT month, app, avg(polarity) AS app_polarity
    FROM months JOIN dated_scores ON posted_at < month_end
    GROUP BY month, app
)
SELECT month, genre, count(*) AS app_count, count(app_polarity) AS reviewed_count, avg(stars) AS average_rating,
    avg(app_polarity) AS average_sentiment_polarity
FROM entries LEFT JOIN sentiment USING (month, app)
GROUP BY month, genre
