-- The standard catalogue made from the deliveries, with each listing's file.
SELECT file_name, app, string_split(category, ';') AS category, rating_number AS rating,
    whole_votes AS reviews, size_number AS size, installs, app_type AS type, price_number AS price,
    content_rating, string_split(genres, ';') AS genres, updated_at AS last_updated,
    current_ver AS current_version, android_ver AS minimum_android_version
FROM typed_listings
WHERE source = 'delivered' AND complete
