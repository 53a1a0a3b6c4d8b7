WITH complaints AS (
    SELECT date_trunc('week', posted_at)::DATE AS own_week, unnest([0, 1, 2, 3, 4]) AS weeks_on,
        list_distinct(regexp_extract_all(lower(translated_review), '\p{L}+')) AS words
    FROM feed_reviews
    WHERE sentiment = 'Negative' AND translated_review IS NOT NULL AND posted_at IS NOT NULL
), weeks AS (
    SELECT own_week + 7 * weeks_on AS week_start,
        count(*) FILTER (weeks_on = 0) AS all_now, count(*) FILTER (weeks_on > 0) AS all_before
    FROM complaints GROUP BY week_start
), uses AS (
    SELECT own_week + 7 * weeks_on AS week_start, word,
        count(*) FILTER (weeks_on = 0) AS complaint_count, count(*) FILTER (weeks_on > 0) AS count_before
    FROM (SELECT *, unnest(words) AS word FROM complaints) GROUP BY week_start, word
), scored AS (
    SELECT week_start, word, complaint_count, (count_before + 1) * (all_now / (all_before + 1)) AS expected_count,
        (complaint_count - expected_count) / sqrt(expected_count) AS surprise
    FROM uses JOIN weeks USING (week_start)
    WHERE all_before > 0 AND complaint_count >= 5
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY surprise DESC, word)::INT AS place,
    * EXCLUDE (week_start)
FROM scored
WHERE surprise > 0
QUALIFY place <= 5
