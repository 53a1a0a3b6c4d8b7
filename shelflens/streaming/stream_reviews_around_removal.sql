SELECT DISTINCT crawl_id, review_id, app, crawled_at, posted_at, sentiment
FROM app_feed JOIN review_feed USING (app)
WHERE removed AND posted_at BETWEEN crawled_at - INTERVAL 168 HOURS AND crawled_at + INTERVAL 168 HOURS
