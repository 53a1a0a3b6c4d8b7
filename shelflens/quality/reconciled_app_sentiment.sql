WITH credited AS (
    SELECT app, polarity, true AS own FROM stored_reviews WHERE app IN (SELECT app FROM apps)
    UNION ALL
    SELECT matched_app, polarity, false
    FROM stored_reviews JOIN orphan_matches ON app = review_app
    WHERE candidate_count = 1
)
SELECT app,
    count(*) FILTER (own) AS own_count,
    count(*) FILTER (NOT own) AS recovered_count,
    avg(polarity) FILTER (own) AS own_polarity,
    avg(polarity) AS average_polarity
FROM credited
WHERE polarity IS NOT NULL
GROUP BY app
