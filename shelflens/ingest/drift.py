"""Distribution drift between a delivery and the stored catalogue, to catch errors that header validation misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.listing import split_list
from shelflens.operators.skew import skew_join
from shelflens.sources.deliveries import parse_records
from shelflens.sources.schemas import LISTING_FIELDS
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import materialize

# High-cardinality fields, for which only the distribution of format patterns is stable across deliveries.
SHAPED_FIELDS = ("app", "reviews", "app_size", "last_updated", "current_ver")


def _normalise_for_drift(field: str) -> Column:
    """Return the values to compare: a format pattern (``a 9, 9`` for a date), individual genres, or the raw value."""
    if field in SHAPED_FIELDS:
        return F.array(
            F.regexp_replace(F.regexp_replace(field, r"\p{L}+", "a"), "[0-9]+", "9")
        )
    return (
        F.coalesce(split_list(field), F.array(field))
        if field == "genres"
        else F.array(field)
    )


def _count_field_values(listings: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count each (field, value) pair, wrapped in a ``cell`` struct so that it forms a null-safe join key.

    A listing's weight is split evenly across its genres.
    """
    normalised = listings.select(
        *group_cols,
        *(_normalise_for_drift(field).alias(field) for field in LISTING_FIELDS)
    )
    values = normalised.unpivot(group_cols, list(LISTING_FIELDS), "column_name", "all")
    values = values.withColumn("value", F.explode_outer("all"))
    value_counts = values.groupBy(*group_cols, "column_name", "value").agg(
        F.sum(1 / F.size("all")).alias("count")
    )
    return materialize(
        value_counts.select(
            *group_cols, F.struct("column_name", "value").alias("cell"), "count"
        )
    )


def measure_drift(apps: DataFrame, records: DataFrame) -> DataFrame:
    """Measure drift from the value distribution of all stored listings, per file and field.

    ``distance`` is the total variation distance, from 0 for identical distributions to 1 for disjoint
    ones. ``unseen_share`` is the fraction of the file's records whose value appears in no stored listing.
    """
    delivered = _count_field_values(records, ["file_name"])
    totals = delivered.filter("cell.column_name = 'app'").groupBy("file_name")
    totals = totals.agg(F.sum("count").cast("long").alias("record_count"))
    stored = _count_field_values(apps, []).withColumnRenamed("count", "stored_count")
    share = F.col("count") / F.col("record_count")
    stored_share = F.coalesce(
        F.try_divide("stored_count", apps.agg(F.count("*")).scalar()), F.lit(0.0)
    )
    return (
        skew_join(
            skew_join(delivered, stored, ["cell"], "left"),
            totals,
            ["file_name"],
            counted_in=delivered[["file_name"]],
        )
        .groupBy("file_name", "cell.column_name", "record_count")
        .agg(
            F.sum(F.greatest(share - stored_share, F.lit(0.0))).alias("distance"),
            F.sum(F.when(F.isnull("stored_count"), share).otherwise(0.0)).alias(
                "unseen_share"
            ),
        )
    )


def catalogue_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalogue delivery's values with the stored ones to detect swapped or recoded fields."""
    apps, lines = read_tables(spark, data_dir, "apps", "app_csv_lines")
    return measure_drift(apps, parse_records(lines, LISTING_FIELDS))
