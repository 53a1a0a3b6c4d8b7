"""Validation rules for raw listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.arrays import matching_condition_names
from shelflens.functions.numbers import full_match, number
from shelflens.operators.cleaning import is_complete
from shelflens.sources.schemas import LISTING_FIELDS
from shelflens.sources.tables import read_table
from shelflens.storage.folders import output_folder
from shelflens.storage.sinks import write_tables


def violated_rules() -> Column:
    """Return the names of the rules that a listing violates. A null field violates only "incomplete"."""
    is_valid_type = F.col("app_type").isin("Free", "Paid")
    return matching_condition_names(
        {
            "incomplete": ~is_complete(LISTING_FIELDS),
            "bad_rating": (F.col("rating") != "NaN")
            & ~number("rating").between(1, 5).eqNullSafe(True),
            "bad_reviews": ~full_match("reviews", "[0-9]+"),
            "bad_type": ~is_valid_type,
            "price_conflict": is_valid_type
            & ((F.col("app_type") == "Free") != (F.col("price") == "0")),
        }
    )


def split_by_validity(apps: DataFrame, path: str) -> DataFrame:
    """Write each listing to the "valid" or "quarantine" table and return the quarantined rows with their violations."""
    validated = apps.withColumn("broken_rules", violated_rules())
    target_table = F.when(F.size("broken_rules") == 0, "valid").otherwise("quarantine")
    return (
        write_tables(validated, path, target_table)
        .filter(F.col("table") == "quarantine")
        .drop("table")
    )


def catalogue_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the raw listings into valid and quarantine tables, and count violations by app and rule."""
    apps = read_table(spark, data_dir, "apps")
    quarantine = split_by_validity(
        apps, output_folder(spark, output_dir, "validated_catalogue")
    )
    return (
        quarantine.select("app", F.explode("broken_rules").alias("rule_name"))
        .groupBy("app", "rule_name")
        .agg(F.count("*").alias("row_count"))
    )
