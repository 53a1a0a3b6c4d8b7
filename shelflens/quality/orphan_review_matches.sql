SELECT review_app, review_count, candidate_count, matched_app, distance FROM orphan_matches
