SELECT app, crawl_id, crawled_at, category, genres, stars AS rating
FROM latest_crawls
WHERE NOT removed AND complete AND stars >= 4.0
