SELECT * EXCLUDE (file_name) FROM delivered_catalogue LEFT JOIN delivered_sentiment USING (app)
