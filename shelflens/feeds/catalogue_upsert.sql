SELECT app, category, rating, reviews, app_size, installs, app_type, price, content_rating, genres,
    last_updated, current_ver, android_ver, crawl_id
FROM latest_crawls
WHERE NOT removed
UNION ALL
SELECT *, NULL FROM apps ANTI JOIN latest_crawls USING (app)
