WITH prices AS (
    SELECT main_category AS category, app, round(max(euros) * 100) AS cents
    FROM listings WHERE euros > 0 GROUP BY main_category, app
), quartiles AS (
    SELECT category, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
    FROM prices GROUP BY category
)
SELECT category, app, cents / 100 AS price_eur, low / 100 AS q1, high / 100 AS q3
FROM prices JOIN quartiles USING (category)
WHERE cents > high + 3 * (high - low)
