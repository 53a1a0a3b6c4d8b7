"""Sentiment and text analysis of the stored review dump by app, genre and category."""
