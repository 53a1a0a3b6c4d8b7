WITH cells AS (
    SELECT file_name, line_no, is_record, unnest([1, 2, 3, 4, 5]) AS field_no, unnest(list_resize(fields, 5)) AS value
    FROM review_lines
), counted AS (
    SELECT file_name, field_no,
        min(value) FILTER (line_no = 1) AS column_name,
        count(value) FILTER (is_record) AS filled_count,
        count(value) FILTER (is_record AND regexp_full_match(value, '[+-]?[0-9]{1,18}')) AS integer_count,
        count(value) FILTER (is_record
            AND NOT regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN')
        ) AS non_numeric_count
    FROM cells
    GROUP BY file_name, field_no
)
SELECT file_name, field_no, column_name,
    CASE
        WHEN filled_count = 0 OR non_numeric_count > 0 THEN 'string'
        WHEN integer_count = filled_count THEN 'integer'
        ELSE 'double'
    END AS inferred_type,
    filled_count, non_numeric_count
FROM counted
