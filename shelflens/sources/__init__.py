"""Data sources: stored tables, CSV files, and the crawl and review feeds."""
