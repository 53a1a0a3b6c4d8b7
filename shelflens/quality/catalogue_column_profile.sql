WITH names AS (
    SELECT column_name FROM (DESCRIBE apps)
), counted AS (
    SELECT column_name, value, count(*) AS n FROM listing_values WHERE source = 'stored' GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (lower(value) = 'nan'), 0)::BIGINT AS nan_count,
    count(value) AS distinct_count,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counted USING (column_name)
GROUP BY column_name
