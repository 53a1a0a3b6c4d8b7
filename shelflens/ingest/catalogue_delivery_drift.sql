WITH texts AS (
    SELECT source, file_name, column_name, text
    FROM typed_listings UNPIVOT INCLUDE NULLS (text FOR column_name IN (app, category, rating, reviews, app_size,
        installs, app_type, price, content_rating, genres, last_updated, current_ver, android_ver))
), cells AS (
    SELECT source, file_name, column_name,
        CASE WHEN column_name IN ('app', 'reviews', 'app_size', 'last_updated', 'current_ver')
                THEN [regexp_replace(regexp_replace(text, '\p{L}+', 'a', 'g'), '[0-9]+', '9', 'g')]
            WHEN column_name = 'genres' AND text IS NOT NULL THEN string_split(text, ';')
            ELSE [text] END AS compared,
        unnest(compared) AS value, 1 / len(compared) AS vote
    FROM texts
), shares AS (
    SELECT source, file_name, column_name, value,
        round(sum(sum(vote)) OVER (PARTITION BY source, file_name, column_name))::BIGINT AS record_count,
        sum(vote) / record_count AS share
    FROM cells
    GROUP BY source, file_name, column_name, value
)
SELECT new.file_name, new.column_name, new.record_count,
    1 - sum(least(new.share, coalesce(old.share, 0))) AS distance,
    coalesce(sum(new.share) FILTER (old.share IS NULL), 0) AS unseen_share
FROM shares new
LEFT JOIN shares old
    ON old.source = 'stored' AND old.column_name = new.column_name AND old.value IS NOT DISTINCT FROM new.value
WHERE new.source = 'delivered'
GROUP BY ALL
