WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
  SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), windows AS (
  SELECT id AS item_id, least(len(words), 10) AS size,
    unnest([array_to_string(words[place:place + 9], ' ') FOR place IN range(1, greatest(len(words) - 8, 2))]) AS phrase
  FROM worded WHERE is_item AND len(words) > 0
), passages AS (
  SELECT number, size, unnest(range(1, len(words) - size + 2)) AS start,
    unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS phrase
  FROM worded, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
  SELECT number, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
  FROM passages JOIN windows USING (size, phrase)
), found AS (
  SELECT number, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hits GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, found.number IS NOT NULL AS contaminated
FROM worded LEFT JOIN found ON worded.number = found.number WHERE NOT is_item
