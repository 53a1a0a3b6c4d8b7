"""Detect rings of apps with identical long review texts, a sign of purchased reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.components import connected_components
from shelflens.operators.skew import skew_join
from shelflens.sources.tables import read_table
from shelflens.storage.folders import materialize


def find_rings(reviews: DataFrame, min_length: int = 100) -> DataFrame:
    """Return each linked app with its ring ID (the minimum app name in the ring) and the ring size.

    Texts are hashed with SHA-256 before the shuffle. Apps that share a text are linked only to the minimum
    app name for that text, which yields the same connected components as linking every pair.
    """
    app_text_hashes = materialize(
        reviews.filter(
            F.col("app").isNotNull() & (F.length("translated_review") >= min_length)
        ).select(
            F.unhex(F.sha2("translated_review", 256)).alias("text"),
            F.col("app").alias("high"),
        )
    )
    shared_texts = (
        app_text_hashes.groupBy("text")
        .agg(F.min("high").alias("low"), F.max("high").alias("last"))
        .filter("low < last")
    )
    edges = skew_join(app_text_hashes, shared_texts, ["text"]).filter("high > low")
    ring_members = connected_components(edges).toDF("app", "ring")
    ring_sizes = ring_members.groupBy("ring").agg(F.count("*").alias("ring_size"))
    return skew_join(ring_members, ring_sizes, ["ring"]).select(
        "app", "ring", "ring_size"
    )


def copied_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of apps linked, directly or transitively, by identical long review texts."""
    return find_rings(read_table(spark, data_dir, "app_reviews"))
