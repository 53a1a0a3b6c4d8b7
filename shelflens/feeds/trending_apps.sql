WITH spans AS (
    SELECT last(main_category ORDER BY crawled_at, crawl_id) AS category, app,
        first(votes ORDER BY crawled_at, crawl_id) AS first_votes,
        last(votes ORDER BY crawled_at, crawl_id) AS last_votes,
        (max(crawled_at)::DATE - min(crawled_at)::DATE)::INT AS days,
        (last_votes - first_votes) / ((first_votes + 100) * days) AS daily_growth
    FROM crawls
    WHERE NOT removed AND complete AND votes IS NOT NULL
    GROUP BY app
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY daily_growth DESC, app)::INT AS place,
    * EXCLUDE (category)
FROM spans
WHERE days >= 14 AND last_votes > first_votes
QUALIFY place <= 10
