WITH listed AS (
    SELECT app, count(*) AS n, count(*) FILTER (complete) AS usable
    FROM typed_listings WHERE source = 'stored' GROUP BY app
), reviewed AS (
    SELECT app, count(*) AS n, count(polarity) AS usable FROM stored_reviews GROUP BY app
)
SELECT app,
    coalesce(listed.n, 0) AS listing_count, coalesce(listed.usable, 0) AS complete_count,
    coalesce(reviewed.n, 0) AS review_count, coalesce(reviewed.usable, 0) AS scored_count,
    CASE 0
        WHEN listing_count THEN 'unlisted'
        WHEN complete_count THEN 'incomplete'
        WHEN review_count THEN 'unreviewed'
        WHEN scored_count THEN 'unscored'
        ELSE 'covered'
    END AS coverage
FROM listed FULL JOIN reviewed USING (app)
WHERE app IS NOT NULL
