WITH records AS (
    SELECT file_name, coalesce(fields[2], 'nan') = 'nan' AS placeholder,
        [fields[1], fields[2], fields[3], fields[4], fields[5]] AS review
    FROM review_lines
    WHERE is_record
    UNION ALL
    SELECT NULL, NULL, [app, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity]
    FROM app_reviews
), judged AS (
    SELECT file_name,
        CASE WHEN placeholder THEN 'placeholder'
            WHEN bool_or(file_name IS NULL) OVER (PARTITION BY review) THEN 'stored'
            WHEN first_value(file_name) OVER (PARTITION BY review ORDER BY arrived_at, file_name) <> file_name
                THEN 'earlier_file'
            WHEN row_number() OVER (PARTITION BY review, file_name) > 1 THEN 'repeat'
            ELSE 'new' END AS kind
    FROM records
    LEFT JOIN (SELECT file_name, max(received_at) AS arrived_at FROM csv_receipts GROUP BY file_name) USING (file_name)
)
SELECT file_name,
    count(*) AS record_count,
    count(*) FILTER (kind = 'placeholder') AS placeholder_count,
    count(*) FILTER (kind = 'stored') AS stored_count,
    count(*) FILTER (kind = 'earlier_file') AS earlier_file_count,
    count(*) FILTER (kind = 'repeat') AS repeat_count,
    count(*) FILTER (kind = 'new') AS new_count
FROM judged
WHERE file_name IS NOT NULL
GROUP BY file_name
