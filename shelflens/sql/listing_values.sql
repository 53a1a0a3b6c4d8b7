-- One row per listing and field, with the field's name and its place in the table.
SELECT source, app, unnest(range(13)) AS place,
    unnest(['app', 'category', 'rating', 'reviews', 'app_size', 'installs', 'app_type', 'price',
        'content_rating', 'genres', 'last_updated', 'current_ver', 'android_ver']) AS column_name,
    unnest([app, category, rating, reviews, app_size, installs, app_type, price,
        content_rating, genres, last_updated, current_ver, android_ver]) AS value
FROM typed_listings
