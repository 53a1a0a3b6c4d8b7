-- The crawls that name an app, each once.
SELECT * FROM typed_listings WHERE source = 'crawled' AND app IS NOT NULL
