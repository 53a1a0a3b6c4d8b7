-- The listings of all three sources, with every reading of their text fields.
WITH raw AS (
    SELECT 'stored' AS source, * FROM apps
    UNION ALL BY NAME SELECT 'delivered' AS source, * FROM catalogue_records
    UNION ALL BY NAME SELECT DISTINCT 'crawled' AS source, * FROM app_feed
), parsed AS (
    SELECT *,
        list_count([app, category, rating, reviews, app_size, installs, app_type, price, content_rating,
            genres, last_updated, current_ver, android_ver]) = 13 AS complete,
        split_part(category, ';', 1) AS main_category,
        CASE WHEN regexp_full_match(rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN')
            THEN try_cast(rating AS DOUBLE) END AS rating_number,
        CASE WHEN regexp_full_match(reviews, '[0-9]{1,12}') THEN try_cast(reviews AS BIGINT) END AS votes,
        CASE WHEN regexp_full_match(reviews, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(regexp_replace(reviews, '^([+-]?)([0-9]*).*', '\10\2') AS BIGINT) END AS whole_votes,
        CASE WHEN app_size[-1] IN ('M', 'G', 'K') THEN replace(app_size, app_size[-1], '') ELSE '0' END AS amount,
        CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN')
            THEN try_cast(amount AS DOUBLE) END AS size_number,
        CASE WHEN regexp_full_match(translate(installs, ',+', ''), '[0-9]{1,12}')
            THEN try_cast(translate(installs, ',+', '') AS BIGINT) END AS min_installs,
        CASE WHEN contains(price, '$') THEN price[2:] END AS dollars,
        CASE WHEN regexp_full_match(dollars, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *|NaN')
            THEN try_cast(dollars AS DOUBLE) END * 0.9::DOUBLE AS exact_euros,
        CASE WHEN regexp_full_match(last_updated, '(January|February|March|April|May|June|July|August|'
                || 'September|October|November|December) [0-9]{1,2}, [0-9]{4}') AND last_updated NOT LIKE '%0000'
            THEN try_strptime(last_updated, '%B %d, %Y') END AS updated_at,
        regexp_extract(android_ver, '^[0-9]+') AS major,
        regexp_extract(android_ver, '^[0-9]+\.([0-9]+)', 1) AS minor,
        length(major) BETWEEN 1 AND 4 AND length(minor) <= 4 AS has_os
    FROM raw
)
SELECT *,
    CASE WHEN isfinite(rating_number) THEN rating_number END AS stars,
    coalesce(round(try_cast(exact_euros::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, exact_euros) AS price_number,
    CASE WHEN isfinite(price_number) THEN price_number END AS euros,
    CASE WHEN has_os THEN try_cast(major AS INT) END AS os_major,
    CASE WHEN has_os THEN coalesce(try_cast(minor AS INT), 0) END AS os_minor
FROM parsed
