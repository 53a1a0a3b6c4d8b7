"""Detect spelling variants of app names, categories and genres, which split one group into several."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.listing import split_list
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.tables import read_table

_GROUP_KEYS = ["column_name", "folded"]


def find_spelling_variants(apps: DataFrame) -> DataFrame:
    """Find spellings that differ from the canonical one only in case or surrounding spaces, with counts for both.

    The canonical spelling is the most frequent, with ties broken lexicographically. The result can be used
    as a lookup table for replacements.
    """
    arrays = apps.select(
        F.array("app").alias("app"),
        *(split_list(name).alias(name) for name in ("category", "genres"))
    )
    spellings = materialize_if_needed(
        arrays.unpivot([], arrays.columns, "column_name", "spellings")
        .select("column_name", F.explode_outer("spellings").alias("spelling"))
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("use_count"))
    ).withColumn("folded", F.lower(F.trim("spelling")))
    canonical = (
        spellings.groupBy(*_GROUP_KEYS)
        .agg(
            F.min(F.struct(-F.col("use_count"), "spelling", "use_count")).alias(
                "usual"
            ),
            F.count("*").alias("ways"),
        )
        .filter("ways > 1")
        .selectExpr(
            *_GROUP_KEYS,
            "usual.spelling AS usual_spelling",
            "usual.use_count AS usual_count"
        )
    )
    return (
        skew_join(spellings, canonical, _GROUP_KEYS)
        .filter("spelling != usual_spelling")
        .drop("folded")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map app names, categories and genres that vary in case or surrounding spaces to their canonical spelling."""
    return find_spelling_variants(read_table(spark, data_dir, "apps"))
