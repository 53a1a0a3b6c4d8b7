WITH mentions AS (
    SELECT app, unnest(list_distinct(words)) AS word
    FROM stored_reviews WHERE sentiment = 'Negative' AND app IN (SELECT app FROM app_genres)
), in_genre AS (
    SELECT genre, word, count(*) AS complaint_count FROM mentions JOIN app_genres USING (app) GROUP BY ALL
), in_store AS (
    SELECT word, count(*) AS store_count FROM mentions GROUP BY word
)
SELECT genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY complaint_count / store_count DESC, complaint_count DESC, word)::INT AS place,
    word, complaint_count, store_count, complaint_count / store_count AS genre_share
FROM in_genre JOIN in_store USING (word)
WHERE complaint_count >= 5
QUALIFY place <= 10
