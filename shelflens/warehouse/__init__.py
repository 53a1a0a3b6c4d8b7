"""End-to-end jobs that maintain persistent tables: a versioned catalogue, a star schema and a review store."""
