"""Base views of the raw catalogue, shared by most analyses.

Like the standard cleaning, they only use complete listings (rows with no nulls). An app is identified only by
its name, which is matched exactly, and may have multiple listings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.listing import first_list_item, split_list
from shelflens.operators.cleaning import drop_incomplete

# Minimum rating for an app to count as highly rated.
HIGH_RATING_THRESHOLD = 4.0


def with_primary_category(apps: DataFrame) -> DataFrame:
    """Return complete listings with ``category`` reduced to its first entry."""
    return drop_incomplete(apps).withColumn("category", first_list_item("category"))


def _explode_genres(apps: DataFrame) -> DataFrame:
    return drop_incomplete(apps).select(
        "app", F.explode(split_list("genres")).alias("genre")
    )


def app_genres(apps: DataFrame) -> DataFrame:
    """Return the distinct (``app``, ``genre``) pairs from complete listings."""
    return _explode_genres(apps).distinct()


def app_genre_sets(apps: DataFrame) -> DataFrame:
    """Return one row per ``app`` with the sorted, distinct ``genres`` of its complete listings."""
    return (
        _explode_genres(apps)
        .groupBy("app")
        .agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    )
