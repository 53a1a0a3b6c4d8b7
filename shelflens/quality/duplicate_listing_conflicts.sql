WITH repeated AS (
    SELECT app, count(*) AS row_count, count(DISTINCT apps) AS distinct_row_count
    FROM apps GROUP BY app HAVING count(*) > 1
), variety AS (
    SELECT app, place, column_name, count(DISTINCT [value]) AS variants
    FROM listing_values WHERE source = 'stored' GROUP BY ALL
)
SELECT app, row_count, distinct_row_count,
    coalesce(list(column_name ORDER BY place) FILTER (variants > 1), []) AS differing_columns
FROM repeated JOIN variety USING (app)
GROUP BY app, row_count, distinct_row_count
