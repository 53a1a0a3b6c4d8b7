WITH scores AS (
    SELECT app, polarity, count(*) OVER (PARTITION BY app) AS n, avg(polarity) OVER (PARTITION BY app) AS own_mean,
        avg(polarity) OVER () AS store_mean
    FROM stored_reviews WHERE app IS NOT NULL AND abs(polarity) <= 1
), store AS (
    SELECT sum((polarity - own_mean) ** 2) / nullif(count(*) - count(DISTINCT app), 0) AS noise,
        (sum((own_mean - store_mean) ** 2) - (count(DISTINCT app) - 1) * noise)
            / nullif(count(*) - avg(n), 0) AS excess,
        CASE WHEN excess < 0 THEN 0 ELSE excess END AS signal
    FROM scores
), weighed AS (
    SELECT DISTINCT app, n, own_mean, store_mean, (SELECT signal FROM store) AS signal,
        (SELECT signal / nullif(signal + noise / n, 0) FROM store) AS own_weight
    FROM scores
)
SELECT app, n AS scored_count, own_mean AS average_polarity, coalesce(own_weight, 1) AS trust,
    trust * own_mean + (1 - trust) * store_mean AS shrunk_polarity, sqrt((1 - own_weight) * signal) AS standard_error
FROM weighed
