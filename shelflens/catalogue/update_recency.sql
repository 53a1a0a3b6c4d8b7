WITH latest AS (
    SELECT app, date_trunc('month', max(updated_at))::DATE AS update_month
    FROM listings WHERE updated_at IS NOT NULL GROUP BY app
), calendar AS (
    SELECT unnest(generate_series(min(update_month), max(update_month), INTERVAL 1 MONTH))::DATE AS update_month
    FROM latest
)
SELECT update_month, count(app) AS app_count,
    (sum(count(app)) OVER (ORDER BY update_month))::BIGINT AS cumulative_count,
    cumulative_count / sum(count(app)) OVER () AS cumulative_share
FROM calendar LEFT JOIN latest USING (update_month)
GROUP BY update_month
