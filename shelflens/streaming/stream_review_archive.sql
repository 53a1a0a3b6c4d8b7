SELECT review_id,
    CASE
        WHEN app IS NULL THEN 'no_app'
        WHEN posted_at IS NULL THEN 'no_time'
        WHEN isnan(sentiment_polarity) OR sentiment_polarity NOT BETWEEN -1 AND 1 THEN 'bad_polarity'
        WHEN isnan(sentiment_subjectivity) OR sentiment_subjectivity NOT BETWEEN 0 AND 1 THEN 'bad_subjectivity'
        ELSE 'archived'
    END AS outcome,
    app, posted_at, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity
FROM feed_reviews
