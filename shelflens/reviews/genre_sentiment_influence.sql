WITH members AS (
    SELECT genre, app, count(*) AS scored_count, sum(polarity) AS total
    FROM stored_reviews JOIN app_genres USING (app)
    WHERE polarity IS NOT NULL
    GROUP BY genre, app
), compared AS (
    SELECT genre, app, scored_count, scored_count / sum(scored_count) OVER everyone AS review_share,
        sum(total) OVER everyone / sum(scored_count) OVER everyone AS genre_polarity,
        sum(total) OVER the_rest / sum(scored_count) OVER the_rest AS polarity_without
    FROM members
    WINDOW everyone AS (PARTITION BY genre),
        the_rest AS (PARTITION BY genre ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY round(abs(genre_polarity - polarity_without), 12) DESC, app)::INT
        AS place,
    * EXCLUDE (genre)
FROM compared
WHERE polarity_without IS NOT NULL
QUALIFY place <= 5
