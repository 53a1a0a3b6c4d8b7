WITH delays AS (
    SELECT received_at::DATE AS received_day, review_id, (epoch_us(received_at) - epoch_us(posted_at)) / 1e6 AS delay
    FROM review_feed
)
SELECT received_day, count(*) AS delivery_count, count(DISTINCT review_id) AS review_count,
    count(DISTINCT review_id) FILTER (delay IS NULL) AS undated_count,
    count(DISTINCT review_id) FILTER (delay < 0) AS early_count,
    count(DISTINCT review_id) FILTER (delay > 3600) AS over_hour_count,
    count(DISTINCT review_id) FILTER (delay > 24 * 3600) AS over_day_count,
    count(DISTINCT review_id) FILTER (delay > 168 * 3600) AS over_week_count,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY received_day
