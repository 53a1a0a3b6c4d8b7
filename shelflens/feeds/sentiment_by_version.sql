WITH sightings AS (
    SELECT app, crawled_at, CASE WHEN NOT removed THEN current_ver END AS version
    FROM app_feed
    QUALIFY row_number() OVER (PARTITION BY app, crawled_at ORDER BY crawl_id DESC) = 1
)
SELECT review.app, version, count(*) AS review_count, avg(polarity) AS average_polarity,
    min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM dated_scores review ASOF LEFT JOIN sightings ON review.app = sightings.app AND posted_at >= crawled_at
GROUP BY review.app, version
