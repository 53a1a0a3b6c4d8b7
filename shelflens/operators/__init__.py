"""Domain-independent, skew-tolerant DataFrame transformations."""
