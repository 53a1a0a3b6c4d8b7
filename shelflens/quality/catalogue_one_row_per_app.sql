SELECT app,
    list_sort(list_distinct(flatten(list(string_split(category, ';')) OVER (PARTITION BY app)))) AS categories,
    rating, reviews, app_size, installs, app_type, price, content_rating, genres, last_updated, current_ver,
    android_ver, count(*) OVER (PARTITION BY app) AS listing_count
FROM listings
QUALIFY row_number() OVER (
    PARTITION BY app
    ORDER BY votes DESC NULLS LAST, category, rating, reviews, app_size, installs, app_type, price,
        content_rating, genres, last_updated, current_ver, android_ver
) = 1
