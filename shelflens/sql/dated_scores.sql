-- The feed reviews that have an app, a posting time and a finite polarity.
SELECT * FROM feed_reviews WHERE app IS NOT NULL AND posted_at IS NOT NULL AND polarity IS NOT NULL
