-- Each reviewed name that is not listed, with the listed names at most one edit away.
-- Two names are one edit apart if they agree again right after their first difference.
-- DuckDB's levenshtein counts bytes, and its lower leaves out the dot of a capital dotted I.
WITH names AS (
    SELECT app, lower(replace(trim(app, ' '), chr(304), 'i' || chr(775))) AS folded,
        bool_or(listed) AS listed, count(*) AS review_count
    FROM (SELECT app, true AS listed FROM apps UNION ALL SELECT app, false FROM app_reviews)
    WHERE app IS NOT NULL
    GROUP BY app
), compared AS (
    SELECT orphan.app AS review_app, known.app AS matched_app, orphan.folded AS a, known.folded AS b,
        len(list_filter(range(1, length(a) + 1), lambda n: a[:n] = b[:n])) AS common
    FROM names orphan JOIN names known ON abs(length(orphan.folded) - length(known.folded)) <= 1
    WHERE known.listed AND NOT orphan.listed AND levenshtein(orphan.folded, known.folded) <= 4
), candidates AS (
    SELECT review_app, matched_app, (a <> b)::INT AS distance
    FROM compared
    WHERE a[common + 2:] = b[common + 2:] OR a[common + 2:] = b[common + 1:] OR a[common + 1:] = b[common + 2:]
)
SELECT app AS review_app, review_count, count(matched_app) AS candidate_count,
    first(matched_app ORDER BY distance, matched_app) AS matched_app, min(distance) AS distance
FROM names LEFT JOIN candidates ON review_app = app
WHERE NOT listed
GROUP BY app, review_count
