WITH entries AS (
    SELECT unnest(string_split(genres, ';')) AS genre, app, stars, votes
    FROM listings WHERE stars >= 4.0 AND votes IS NOT NULL
), best AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY genre, app ORDER BY stars DESC, votes DESC) = 1
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY stars DESC, votes DESC, app)::INT AS place,
    app, stars AS rating, votes AS reviews
FROM best
QUALIFY place <= 10
