WITH releases AS (
    SELECT crawl_id, app, crawled_at,
        lag(current_ver) OVER (PARTITION BY app ORDER BY crawled_at, crawl_id) AS old_version,
        current_ver AS new_version
    FROM crawls
    WHERE NOT removed AND current_ver IS NOT NULL
    QUALIFY old_version <> new_version
)
SELECT crawl_id, releases.app, crawled_at, old_version, new_version,
    count(*) FILTER (posted_at < crawled_at) AS before_count,
    avg(polarity) FILTER (posted_at < crawled_at) AS before_polarity,
    count(*) FILTER (posted_at >= crawled_at) AS after_count,
    avg(polarity) FILTER (posted_at >= crawled_at) AS after_polarity
FROM releases
LEFT JOIN dated_scores review ON review.app = releases.app
    AND posted_at >= crawled_at - INTERVAL 14 DAYS AND posted_at < crawled_at + INTERVAL 14 DAYS
GROUP BY ALL
