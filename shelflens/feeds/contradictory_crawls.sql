WITH compared AS (
    SELECT crawl_id, app, crawled_at, lag(crawl_id) OVER timeline AS previous_crawl_id, [
        if(votes < lag(votes) OVER timeline, 'votes_fell', NULL),
        if(min_installs < lag(min_installs) OVER timeline, 'installs_fell', NULL),
        if(updated_at < lag(updated_at) OVER timeline, 'update_went_back', NULL),
        if(nullif(current_ver, 'NaN') <> nullif(lag(current_ver) OVER timeline, 'NaN')
            AND updated_at = lag(updated_at) OVER timeline, 'version_without_update', NULL)
    ] AS checks
    FROM crawls
    WHERE complete AND NOT removed
    WINDOW timeline AS (PARTITION BY app ORDER BY crawled_at, crawl_id)
)
SELECT crawl_id, app, crawled_at, previous_crawl_id, list_filter(checks, lambda fault: fault IS NOT NULL) AS faults
FROM compared
WHERE len(faults) > 0
