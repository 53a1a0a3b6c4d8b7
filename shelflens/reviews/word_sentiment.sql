SELECT word, count(*) AS review_count, count(DISTINCT app) AS app_count, avg(polarity) AS average_polarity,
    avg((polarity < 0)::INT) AS negative_share
FROM (
    SELECT app, polarity, unnest(list_distinct(words)) AS word
    FROM stored_reviews WHERE polarity IS NOT NULL AND translated_review <> 'nan'
)
GROUP BY word
HAVING count(*) >= 5
