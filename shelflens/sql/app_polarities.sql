-- The mean polarity of each app with scored reviews in the dump.
SELECT app, avg(polarity) AS app_polarity FROM stored_reviews WHERE polarity IS NOT NULL GROUP BY app
