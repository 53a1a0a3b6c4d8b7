WITH sets AS (
    SELECT app, place, column_name,
        list_sort(list(DISTINCT value) FILTER (source = 'stored')) AS old_values,
        list_sort(list(DISTINCT value) FILTER (source = 'delivered')) AS new_values
    FROM listing_values
    WHERE app IS NOT NULL AND source <> 'crawled'
    GROUP BY app, place, column_name
)
SELECT app,
    CASE WHEN old_values IS NULL THEN 'added' WHEN new_values IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN list(column_name ORDER BY place) ELSE [] END AS changed_columns
FROM sets
WHERE old_values IS DISTINCT FROM new_values
GROUP BY app, change_kind
