WITH entries AS (
    SELECT unnest(string_split(genres, ';')) AS genre, app, euros * min_installs AS revenue
    FROM listings WHERE euros > 0 AND min_installs IS NOT NULL
)
SELECT genre, count(*) AS app_count, sum(revenue) AS revenue_eur, max(revenue) AS largest_revenue_eur
FROM (SELECT genre, app, max(revenue) AS revenue FROM entries GROUP BY genre, app)
GROUP BY genre
