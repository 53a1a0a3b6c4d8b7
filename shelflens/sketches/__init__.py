"""Approximate aggregations that use mergeable, bounded-size sketches to avoid shuffling every value."""
