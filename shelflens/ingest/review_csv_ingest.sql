SELECT line_id,
    CASE
        WHEN malformed THEN 'bad_number'
        WHEN coalesce(app, translated_review, sentiment,
            nullif(sentiment_polarity, 'NaN'), nullif(sentiment_subjectivity, 'NaN')) IS NULL THEN 'empty'
        ELSE 'kept'
    END AS outcome,
    app, translated_review, sentiment,
    polarity_number AS sentiment_polarity, subjectivity_number AS sentiment_subjectivity
FROM typed_reviews
WHERE source = 'delivered'
