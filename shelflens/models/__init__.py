"""Statistical models and machine learning on listings and reviews."""
