WITH sized AS (
    SELECT app, genre, count(*) OVER (PARTITION BY genre) AS size FROM app_genres
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS pair_count, a.size AS count_a, b.size AS count_b,
    count(*) * (SELECT count(DISTINCT app) FROM app_genres) / (a.size * b.size) AS lift,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.app = b.app AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
