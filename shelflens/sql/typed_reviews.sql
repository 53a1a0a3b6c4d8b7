-- The reviews of the dump and of the deliveries, with every reading of their scores.
WITH raw AS (
    SELECT 'stored' AS source, NULL::BIGINT AS line_id, * FROM app_reviews
    UNION ALL
    SELECT 'delivered', line_id, fields[1], fields[2], fields[3], fields[4], fields[5]
    FROM review_lines WHERE is_record
)
SELECT *,
    CASE WHEN regexp_full_match(sentiment_polarity, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN')
        THEN try_cast(sentiment_polarity AS DOUBLE) END AS polarity_number,
    CASE WHEN regexp_full_match(sentiment_subjectivity, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN')
        THEN try_cast(sentiment_subjectivity AS DOUBLE) END AS subjectivity_number,
    (sentiment_polarity IS NOT NULL AND polarity_number IS NULL)
        OR (sentiment_subjectivity IS NOT NULL AND subjectivity_number IS NULL) AS malformed,
    CASE WHEN isfinite(polarity_number) THEN polarity_number END AS polarity,
    CASE WHEN isfinite(subjectivity_number) THEN subjectivity_number END AS subjectivity
FROM raw
