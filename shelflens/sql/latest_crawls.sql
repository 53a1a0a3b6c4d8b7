-- Each app's latest crawl.
SELECT * FROM crawls QUALIFY row_number() OVER (PARTITION BY app ORDER BY crawled_at DESC, crawl_id DESC) = 1
