"""Detect and deduplicate apps with multiple listings, which inflate all listing counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.aggregates import has_multiple_values
from shelflens.functions.arrays import matching_condition_names
from shelflens.functions.listing import split_list
from shelflens.functions.numbers import parse_count
from shelflens.operators.cleaning import drop_incomplete
from shelflens.operators.skew import aggregate_per_key
from shelflens.sources.schemas import LISTING_DETAILS, LISTING_FIELDS
from shelflens.sources.tables import read_table


def _compare_variants(listings: DataFrame) -> DataFrame:
    variants = listings.groupBy(*LISTING_FIELDS).count()
    return variants.groupBy("app").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_row_count"),
        matching_condition_names(
            {name: has_multiple_values(name) for name in LISTING_DETAILS}
        ).alias("differing_columns"),
    )


def find_conflicting_listings(apps: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and conflicting columns for each app with multiple rows."""
    return aggregate_per_key(
        apps.filter("app IS NOT NULL"), ["app"], _compare_variants
    ).filter("row_count > 1")


def deduplicate_listings(apps: DataFrame) -> DataFrame:
    """Keep each app's most reviewed complete listing and merge the categories of all its complete listings.

    Unparseable review counts rank last. Ties go to the row that sorts first, so the result is deterministic.
    """
    reviews_sort_key = F.coalesce(-parse_count("reviews"), F.lit(1))
    deduplicated = (
        drop_incomplete(apps)
        .select("*", F.posexplode(split_list("category")).alias("place", "piece"))
        .groupBy("app")
        .agg(
            F.sort_array(F.collect_set("piece")).alias("categories"),
            F.min(F.struct(reviews_sort_key, *LISTING_DETAILS)).alias("winner"),
            F.count_if(F.col("place") == 0).alias("listing_count"),
        )
    )
    detail_columns = [
        f"winner.{name}" for name in LISTING_DETAILS if name != "category"
    ]
    return deduplicated.select("app", "categories", *detail_columns, "listing_count")


def duplicate_listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report apps with duplicate listings and the columns in which those listings conflict."""
    return find_conflicting_listings(read_table(spark, data_dir, "apps"))


def catalogue_one_row_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue to each app's most reviewed listing, with all its categories merged."""
    return deduplicate_listings(read_table(spark, data_dir, "apps"))
