WITH ranked AS (
    SELECT main_category AS category, max(min_installs) AS x,
        row_number() OVER (PARTITION BY main_category ORDER BY max(min_installs)) AS i,
        count(*) OVER (PARTITION BY main_category) AS n
    FROM listings WHERE min_installs IS NOT NULL GROUP BY main_category, app
)
SELECT category, n AS app_count, sum(x)::BIGINT AS total_installs,
    sum((2 * i - n - 1) * x::HUGEINT) / nullif(n * sum(x), 0) AS gini,
    sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS top_percent_share
FROM ranked
GROUP BY category, n
