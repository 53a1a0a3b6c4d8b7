WITH texts AS (
    SELECT app, CASE WHEN polarity > 0 THEN 'positive' ELSE 'negative' END AS side, translated_review,
        arg_max(polarity, abs(polarity)) AS strongest
    FROM stored_reviews
    WHERE app IS NOT NULL AND polarity <> 0 AND translated_review <> 'nan'
    GROUP BY app, side, translated_review
)
SELECT app, side,
    row_number() OVER (PARTITION BY app, side ORDER BY abs(strongest) DESC, translated_review)::INT AS place,
    translated_review, strongest AS polarity
FROM texts
QUALIFY place <= 3
