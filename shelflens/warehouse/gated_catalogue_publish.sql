WITH judged AS (
    SELECT *, is_record AND len(fields) = 13 AND list_count(fields) = 13 AS sound FROM catalogue_lines
), files AS (
    SELECT file_name,
        any_value(list_transform(fields, lambda name: translate(lower(name), ' _', ''))) FILTER (line_no = 1) AS names
    FROM judged
    GROUP BY file_name
    HAVING bool_or(is_record) AND 100 * count(*) FILTER (sound) >= 95 * count(*) FILTER (is_record)
), headed AS (
    SELECT *, (SELECT max(received_at) FROM csv_receipts WHERE csv_receipts.file_name = files.file_name) AS arrived_at,
        ['app', 'category', 'rating', 'reviews', 'size', 'installs', 'type', 'price', 'contentrating',
            'genres', 'lastupdated', 'currentver', 'androidver'] AS expected
    FROM files
), versions AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at NULLS LAST, file_name) AS version
    FROM headed WHERE list_sort(names) = list_sort(expected)
), published AS (
    SELECT line_id, file_name, version, list_transform(expected, lambda name: fields[list_position(names, name)]) AS f
    FROM judged JOIN versions USING (file_name) WHERE sound
)
SELECT line_id, file_name, version AS from_version,
    (SELECT min(version) FROM published later WHERE later.f[1] = own.f[1] AND later.version > own.version)
        AS to_version,
    f[1] AS app, f[2] AS category, f[3] AS rating, f[4] AS reviews, f[5] AS app_size, f[6] AS installs,
    f[7] AS app_type, f[8] AS price, f[9] AS content_rating, f[10] AS genres, f[11] AS last_updated,
    f[12] AS current_ver, f[13] AS android_ver
FROM published own
