SELECT main_category AS category,
    count(*) FILTER (stars IS NULL) AS unrated,
    count(*) FILTER (stars < 2) AS below_2,
    count(*) FILTER (floor(stars) = 2) AS from_2,
    count(*) FILTER (floor(stars) = 3) AS from_3,
    count(*) FILTER (floor(stars) = 4) AS from_4,
    count(*) FILTER (stars >= 5) AS from_5,
    (from_4 + from_5) / nullif(count(stars), 0) AS best_share
FROM listings
GROUP BY main_category
