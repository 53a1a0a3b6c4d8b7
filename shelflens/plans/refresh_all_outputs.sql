WITH reported AS (
    SELECT DISTINCT app FROM typed_reviews WHERE source = 'delivered'
), measured AS (
    SELECT DISTINCT unnest(genres) AS genre FROM delivered_catalogue JOIN delivered_sentiment USING (app)
)
SELECT 'average_sentiment_report' AS job, count(*) AS row_count, count(app) AS key_count FROM reported
UNION ALL
SELECT 'best_apps_export', count(*), count(DISTINCT app)
FROM delivered_catalogue WHERE rating >= 4.0 AND NOT isnan(rating)
UNION ALL
SELECT 'clean_catalogue', count(*), count(DISTINCT app) FROM delivered_catalogue
UNION ALL
SELECT 'catalogue_sentiment_export', count(*), count(DISTINCT app) FROM delivered_catalogue
UNION ALL
SELECT 'genre_metrics_export', count(*), count(*) FROM measured
