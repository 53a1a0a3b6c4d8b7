WITH waiting AS (
    SELECT app, last_crawled_at, count(*) AS review_count, count(*) FILTER (polarity < 0) AS negative_count,
        max(posted_at) AS last_posted_at
    FROM feed_reviews LEFT JOIN (SELECT app, max(crawled_at) AS last_crawled_at FROM app_feed GROUP BY app) USING (app)
    WHERE app IS NOT NULL AND posted_at IS NOT NULL AND coalesce(last_crawled_at < posted_at, true)
    GROUP BY app, last_crawled_at
)
SELECT row_number() OVER (ORDER BY negative_count DESC, review_count DESC, app) AS place, * FROM waiting
