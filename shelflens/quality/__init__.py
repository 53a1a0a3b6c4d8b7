"""Data quality checks for the raw tables and for silent data loss in the standard cleaning and joins."""
