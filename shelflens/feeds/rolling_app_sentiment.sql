SELECT app, posted_day,
    count(*) OVER that_day AS day_count, avg(polarity) OVER that_day AS day_polarity,
    count(*) OVER four_weeks AS rolling_count, avg(polarity) OVER four_weeks AS rolling_polarity,
    count(*) OVER so_far AS total_count, avg(polarity) OVER so_far AS total_polarity
FROM dated_scores
WINDOW that_day AS (PARTITION BY app, posted_day),
    four_weeks AS (PARTITION BY app ORDER BY posted_day RANGE INTERVAL 27 DAYS PRECEDING),
    so_far AS (PARTITION BY app ORDER BY posted_day)
QUALIFY row_number() OVER that_day = 1
