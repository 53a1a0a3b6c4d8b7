WITH judged AS (
    SELECT *,
        list_transform(fields, lambda name: translate(lower(name), ' _', '')) AS names,
        ['app', 'category', 'rating', 'reviews', 'size', 'installs', 'type', 'price', 'contentrating',
            'genres', 'lastupdated', 'currentver', 'androidver'] AS expected
    FROM catalogue_lines
)
SELECT file_name,
    CASE
        WHEN bool_or(line_no = 1 AND names = expected) THEN 'match'
        WHEN bool_or(line_no = 1 AND list_sort(names) = list_sort(expected)) THEN 'reordered'
        ELSE 'different'
    END AS header_status,
    count(*) FILTER (is_record) AS record_count,
    count(*) FILTER (line_no <> 1 AND NOT is_record) AS blank_count,
    count(*) FILTER (is_record AND len(fields) <> 13) AS wrong_width_count
FROM judged
GROUP BY file_name
