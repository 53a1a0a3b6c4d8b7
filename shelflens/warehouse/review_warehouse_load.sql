WITH sightings AS (
    SELECT app, 1 AS met_in, false AS is_review, NULL::DOUBLE AS polarity FROM apps
    UNION ALL SELECT app, 1, true, polarity FROM stored_reviews
    UNION ALL SELECT app, 2, true, polarity FROM feed_reviews
)
SELECT app, row_number() OVER (ORDER BY min(met_in), app NULLS FIRST) AS app_key, min(met_in) AS first_load,
    (SELECT coalesce(list(genre ORDER BY genre), []) FROM app_genres WHERE app_genres.app = sightings.app) AS genres,
    count(*) FILTER (is_review AND met_in = 1) AS dump_count, count(*) FILTER (met_in = 2) AS feed_count,
    avg(polarity) AS average_polarity
FROM sightings
GROUP BY app
