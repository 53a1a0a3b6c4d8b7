WITH points AS (
    SELECT main_category AS category, app_polarity AS x, max(stars) AS y
    FROM listings JOIN app_polarities USING (app)
    WHERE stars IS NOT NULL
    GROUP BY main_category, app, app_polarity
)
SELECT category, count(*) AS app_count,
    CASE WHEN count(DISTINCT round(x, 13)) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT round(x, 13)) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT round(x, 13)) > 1 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY category
