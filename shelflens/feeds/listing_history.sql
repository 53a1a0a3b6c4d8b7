WITH counted AS (
    SELECT app, crawled_at, removed, current_ver, price, rating, [removed::VARCHAR, current_ver, price, rating] AS state
    FROM crawls
    QUALIFY row_number() OVER (PARTITION BY app, crawled_at ORDER BY crawl_id DESC) = 1
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY app ORDER BY crawled_at) AS starts FROM counted
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY app ORDER BY crawled_at) AS run FROM marked
)
SELECT app, min(crawled_at) AS valid_from, lead(min(crawled_at)) OVER (PARTITION BY app ORDER BY run) AS valid_to,
    removed, current_ver, price, rating, count(*) AS crawl_count
FROM numbered
GROUP BY app, run, removed, current_ver, price, rating
