-- The reviews of the feed, each once.
SELECT DISTINCT *,
    posted_at::DATE AS posted_day,
    CASE WHEN isfinite(sentiment_polarity) THEN sentiment_polarity END AS polarity
FROM review_feed
