SELECT app, category, rating_number AS rating, reviews, app_size AS size, installs, app_type AS type, price,
    content_rating AS contentrating, genres, last_updated AS lastupdated, current_ver AS currentver,
    android_ver AS androidver
FROM typed_listings
WHERE source = 'delivered' AND complete AND rating_number >= 4.0 AND NOT isnan(rating_number)
