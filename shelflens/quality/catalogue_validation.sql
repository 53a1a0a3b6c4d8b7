WITH raw AS (
    SELECT * FROM typed_listings WHERE source = 'stored'
)
SELECT app, rule_name, count(*) AS row_count
FROM (
    SELECT app, 'incomplete' AS rule_name FROM raw WHERE NOT complete
    UNION ALL
    SELECT app, 'bad_rating' FROM raw WHERE rating <> 'NaN' AND (stars IS NULL OR stars NOT BETWEEN 1 AND 5)
    UNION ALL
    SELECT app, 'bad_reviews' FROM raw WHERE NOT regexp_full_match(reviews, '[0-9]+')
    UNION ALL
    SELECT app, 'bad_type' FROM raw WHERE app_type NOT IN ('Free', 'Paid')
    UNION ALL
    SELECT app, 'price_conflict' FROM raw
    WHERE (app_type = 'Free' AND price <> '0') OR (app_type = 'Paid' AND price = '0')
)
GROUP BY ALL
