WITH entries AS (
    SELECT unnest(coalesce(string_split(genres, ';'), [NULL])) AS genre, rating_number, average_sentiment_polarity,
        CASE WHEN NOT complete THEN 'incomplete'
            WHEN sentiment.app IS NOT NULL THEN 'published'
            WHEN listing.app IN (SELECT app FROM typed_reviews WHERE source = 'delivered') THEN 'rejected'
            ELSE 'unreviewed' END AS fate
    FROM typed_listings listing LEFT JOIN delivered_sentiment sentiment ON listing.app = sentiment.app
    WHERE listing.source = 'delivered'
)
SELECT genre,
    count(*) AS entry_count,
    count(*) FILTER (fate = 'incomplete') AS incomplete_count,
    count(*) FILTER (fate = 'unreviewed') AS unreviewed_count,
    count(*) FILTER (fate = 'rejected') AS rejected_count,
    count(*) FILTER (fate = 'published') AS published_count,
    count(*) FILTER (fate = 'published' AND isnan(rating_number)) AS nan_rating_count,
    count(*) FILTER (fate = 'published' AND isnan(average_sentiment_polarity)) AS nan_sentiment_count
FROM entries
GROUP BY genre
