WITH marked AS (
    SELECT *, coalesce(android_ver IS NULL AND installs IN ('Free', 'Paid')
        AND regexp_full_match(category, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN'), false) AS shifted
    FROM apps
), usual AS (
    SELECT split_part(genres, ';', 1) AS genre, main_category
    FROM listings
    GROUP BY genre, main_category
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, main_category) = 1
), aligned AS (
    SELECT * FROM marked WHERE NOT shifted
    UNION ALL
    SELECT app, main_category, marked.* EXCLUDE (app, android_ver)
    FROM marked LEFT JOIN usual ON genre = split_part(content_rating, ';', 1)
    WHERE shifted
), corrected AS (
    SELECT *,
        CASE WHEN regexp_full_match(rating, '[0-9],[0-9]') THEN replace(rating, ',', '.') END AS new_rating,
        CASE WHEN regexp_full_match(reviews, '[0-9]{1,3}(,[0-9]{3})+') THEN replace(reviews, ',', '')
            WHEN regexp_full_match(reviews, '[0-9]+(\.[0-9]+)?M')
            THEN (try_cast(reviews[:-2] AS DECIMAL(12, 6)) * 1000000)::BIGINT::VARCHAR END AS new_reviews,
        CASE WHEN regexp_full_match(app_size, '[0-9]{1,3}(,[0-9]{3})+[Kk]') THEN replace(app_size, ',', '')
            WHEN regexp_full_match(app_size, '[0-9]+(\.[0-9]+)? ?(MB|MM|m)')
            THEN rtrim(app_size, ' MBm') || 'M' END AS new_size,
        CASE app_type WHEN 'free' THEN 'Free' WHEN 'paid' THEN 'Paid' END AS new_type,
        CASE WHEN regexp_full_match(price,
                '\$[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?|US\$[0-9]+(\.[0-9]+)?|[0-9]+(\.[0-9]+)?\$')
            THEN '$' || translate(price, 'US$,', '') END AS new_price,
        CASE WHEN regexp_full_match(last_updated, '[A-Za-z]+ [0-9]{1,2}, [12][0-9]{3}')
            THEN try_strptime(last_updated, ['%B %d, %Y', '%b %d, %Y'])
            WHEN regexp_full_match(last_updated, '([A-Za-z]+ [0-9]{1,2}|[0-9]{1,2} [A-Za-z]+) [12][0-9]{3}')
            THEN try_strptime(last_updated, ['%B %d %Y', '%d %B %Y'])
            WHEN regexp_full_match(last_updated, '[12][0-9]{3}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(last_updated, '%Y-%m-%d') END AS day,
        CASE WHEN last_updated NOT IN (strftime(day, '%B %-d, %Y'), strftime(day, '%B %d, %Y'))
            THEN strftime(day, '%B %-d, %Y') END AS new_date
    FROM aligned
)
SELECT app, category, coalesce(new_rating, rating) AS rating, coalesce(new_reviews, reviews) AS reviews,
    coalesce(new_size, app_size) AS app_size, installs, coalesce(new_type, app_type) AS app_type,
    coalesce(new_price, price) AS price, content_rating, genres, coalesce(new_date, last_updated) AS last_updated,
    current_ver, android_ver,
    list_where(
        ['shifted', 'rating', 'reviews', 'app_size', 'app_type', 'price', 'last_updated'],
        [shifted] || list_transform([new_rating, new_reviews, new_size, new_type, new_price, new_date],
            lambda text: text IS NOT NULL)
    ) AS repairs
FROM corrected
