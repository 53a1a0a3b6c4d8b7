-- DuckDB's lower leaves out the dot of a capital dotted I.
WITH uses AS (
    SELECT 'app' AS column_name, app AS spelling FROM apps
    UNION ALL
    SELECT 'category', unnest(string_split(category, ';')) FROM apps
    UNION ALL
    SELECT 'genres', unnest(string_split(genres, ';')) FROM apps
), spellings AS (
    SELECT column_name, spelling, count(*) AS use_count FROM uses WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(use_count) OVER alike AS usual_count
FROM spellings
WINDOW alike AS (
    PARTITION BY column_name, lower(replace(trim(spelling, ' '), chr(304), 'i' || chr(775)))
    ORDER BY use_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
