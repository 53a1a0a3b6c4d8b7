SELECT app, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity FROM app_reviews
