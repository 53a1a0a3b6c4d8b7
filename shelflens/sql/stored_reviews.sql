-- The reviews of the dump, with their words.
SELECT *, regexp_extract_all(lower(translated_review), '\p{L}+') AS words
FROM typed_reviews
WHERE source = 'stored'
