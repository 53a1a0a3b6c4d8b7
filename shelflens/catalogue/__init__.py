"""Rankings, market metrics and summaries of the stored catalogue."""
