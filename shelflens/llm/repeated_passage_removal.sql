WITH worded AS MATERIALIZED (
  SELECT doc_id, row_number() OVER () AS number, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), places AS (
  SELECT number, doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), windows AS (
  SELECT *, string_agg(word, ' ') OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    AS phrase
  FROM places
), judged AS (
  SELECT number, word, place, place + 50 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeated
  FROM windows
), covered AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY number ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), cuts AS (
  SELECT number, count(*) FILTER (removed) AS n_removed,
    string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
  FROM covered GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM worded LEFT JOIN cuts USING (number)
