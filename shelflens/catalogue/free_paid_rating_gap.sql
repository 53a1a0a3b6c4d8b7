WITH sides AS (
    SELECT main_category AS category, app,
        max(stars) FILTER (app_type = 'Free') AS free_rating, max(stars) FILTER (app_type = 'Paid') AS paid_rating
    FROM listings
    WHERE stars IS NOT NULL AND app_type IN ('Free', 'Paid')
    GROUP BY main_category, app
)
SELECT category, count(free_rating) AS free_count, count(paid_rating) AS paid_count,
    avg(free_rating) AS free_mean, avg(paid_rating) AS paid_mean,
    sqrt(var_samp(free_rating) / free_count + var_samp(paid_rating) / paid_count) AS standard_error
FROM sides
GROUP BY category
