WITH starts AS (
    SELECT app, main_category AS first_category, crawled_at AS first_seen
    FROM crawls WHERE NOT removed AND complete
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY crawled_at, crawl_id) = 1
), lifetimes AS (
    SELECT first_category, min(crawled_at) FILTER (removed AND crawled_at > first_seen) AS gone_at,
        (coalesce(gone_at, max(crawled_at))::DATE - first_seen::DATE)::INT AS days
    FROM starts JOIN crawls USING (app)
    GROUP BY app, first_category, first_seen
), exits AS (
    SELECT first_category AS category, days, count(gone_at) AS removed_count,
        count(*) - removed_count AS censored_count,
        (sum(count(*)) OVER (PARTITION BY first_category ORDER BY days DESC))::BIGINT AS at_risk_count
    FROM lifetimes
    GROUP BY first_category, days
)
SELECT *, product(1 - removed_count / at_risk_count) OVER (PARTITION BY category ORDER BY days) AS survival FROM exits
