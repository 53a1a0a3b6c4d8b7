"""Batch jobs on the crawl and review feeds: incremental table merges and per-app time series analyses."""
