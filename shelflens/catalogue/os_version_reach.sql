WITH lowest AS (
    SELECT main_category AS category, os_major, os_minor
    FROM listings
    WHERE os_major IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY main_category, app ORDER BY os_major, os_minor) = 1
)
SELECT category, os_major, os_minor, count(*) AS app_count,
    (sum(count(*)) OVER (PARTITION BY category ORDER BY os_major, os_minor))::BIGINT AS installable_count,
    installable_count / sum(count(*)) OVER (PARTITION BY category) AS installable_share
FROM lowest
GROUP BY category, os_major, os_minor
