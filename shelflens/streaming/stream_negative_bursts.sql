WITH marked AS (
    SELECT app, posted_at, polarity,
        posted_at > lag(posted_at) OVER (PARTITION BY app ORDER BY posted_at) + INTERVAL 30 MINUTES AS after_gap
    FROM dated_scores WHERE polarity < 0
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY app ORDER BY posted_at) AS burst FROM marked
)
SELECT app, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS review_count,
    avg(polarity) AS average_polarity
FROM numbered
GROUP BY app, burst
HAVING count(*) >= 5
