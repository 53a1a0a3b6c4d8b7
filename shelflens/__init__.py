"""PySpark jobs that clean, join and analyse an app store's catalogue and reviews.

``shelflens.queries`` lists all queries that can be run against a directory of tables.
"""

__version__ = "0.2.0"
