WITH scores AS (
    SELECT app, posted_day, polarity FROM dated_scores WHERE abs(polarity) <= 1
), splits AS (
    SELECT app, shift_day,
        count(*) FILTER (posted_day < shift_day) AS before_count,
        avg(polarity) FILTER (posted_day < shift_day) AS before_polarity,
        count(*) FILTER (posted_day >= shift_day) AS after_count,
        avg(polarity) FILTER (posted_day >= shift_day) AS after_polarity,
        (after_polarity - before_polarity) / stddev_pop(polarity) / sqrt(1 / before_count + 1 / after_count) AS z_score
    FROM scores JOIN (SELECT DISTINCT app, posted_day AS shift_day FROM scores) USING (app)
    GROUP BY app, shift_day
)
SELECT * FROM splits
WHERE least(before_count, after_count) >= 10 AND abs(after_polarity - before_polarity) >= 0.1 AND abs(z_score) >= 3
QUALIFY row_number() OVER (PARTITION BY app ORDER BY round(abs(z_score), 9) DESC, shift_day) = 1
