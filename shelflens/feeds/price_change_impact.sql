WITH priced AS (
    SELECT crawl_id, app, crawled_at, CASE WHEN price = '0' THEN 0 ELSE euros END AS price_eur
    FROM crawls WHERE NOT removed AND price_eur IS NOT NULL
), changes AS (
    SELECT crawl_id, app, crawled_at,
        lag(price_eur) OVER (PARTITION BY app ORDER BY crawled_at, crawl_id) AS old_price_eur,
        price_eur AS new_price_eur
    FROM priced QUALIFY old_price_eur <> new_price_eur
)
SELECT changes.*,
    count(*) FILTER (posted_at < crawled_at) AS before_count,
    avg(polarity) FILTER (posted_at < crawled_at) AS before_polarity,
    count(*) FILTER (posted_at >= crawled_at) AS after_count,
    avg(polarity) FILTER (posted_at >= crawled_at) AS after_polarity
FROM changes LEFT JOIN dated_scores ON dated_scores.app = changes.app
    AND posted_at >= crawled_at - INTERVAL 14 DAYS AND posted_at < crawled_at + INTERVAL 14 DAYS
GROUP BY ALL
