SELECT DISTINCT * FROM review_feed ANTI JOIN (SELECT app FROM latest_crawls WHERE removed) USING (app)
