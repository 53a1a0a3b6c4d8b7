WITH chosen AS (
    SELECT app, main_category AS category, stars AS rating, votes AS reviews
    FROM listings
    WHERE stars IS NOT NULL AND votes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY votes DESC, stars DESC, main_category) = 1
), scored AS (
    SELECT *, (reviews * rating + 100 * avg(rating) OVER ()) / (reviews + 100) AS score FROM chosen
)
SELECT *,
    row_number() OVER (ORDER BY score DESC, app) AS store_place,
    row_number() OVER (PARTITION BY category ORDER BY score DESC, app) AS category_place
FROM scored
