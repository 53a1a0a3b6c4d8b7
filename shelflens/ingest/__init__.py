"""Ingest archived CSV deliveries into tables and validate their contents."""
