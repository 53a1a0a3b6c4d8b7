WITH priced AS (
    SELECT *, CASE WHEN price = '0' THEN 0 ELSE euros END AS new_price_eur FROM crawls WHERE NOT removed
)
SELECT crawl_id, app, crawled_at,
    lag(new_price_eur) OVER (PARTITION BY app ORDER BY crawled_at, crawl_id) AS old_price_eur, new_price_eur
FROM priced
WHERE new_price_eur IS NOT NULL
QUALIFY old_price_eur <> new_price_eur
