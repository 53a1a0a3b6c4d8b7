-- The records of the catalogue deliveries, bound by position.
SELECT line_id, file_name, line_no, len(fields) = 13 AS accepted,
    fields[1] AS app, fields[2] AS category, fields[3] AS rating, fields[4] AS reviews,
    fields[5] AS app_size, fields[6] AS installs, fields[7] AS app_type, fields[8] AS price,
    fields[9] AS content_rating, fields[10] AS genres, fields[11] AS last_updated,
    fields[12] AS current_ver, fields[13] AS android_ver
FROM catalogue_lines
WHERE is_record
