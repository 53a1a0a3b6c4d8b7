SELECT column_name, raw_value, becomes, count(*) AS row_count
FROM (
    SELECT 'rating' AS column_name, rating AS raw_value, 'missing' AS becomes
    FROM listings WHERE rating_number IS NULL
    UNION ALL SELECT 'reviews', reviews, 'missing' FROM listings WHERE whole_votes IS NULL
    UNION ALL SELECT 'price', price, 'missing' FROM listings WHERE price <> '0' AND price_number IS NULL
    UNION ALL SELECT 'last_updated', last_updated, 'missing' FROM listings WHERE updated_at IS NULL
    UNION ALL SELECT 'app_size', app_size, 'missing' FROM listings WHERE size_number IS NULL
    UNION ALL SELECT 'app_size', app_size, 'zero' FROM listings WHERE app_size[-1] NOT IN ('M', 'G', 'K')
)
GROUP BY ALL
