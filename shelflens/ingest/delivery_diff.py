"""Change detection between a newly delivered catalogue and the stored one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.skew import aggregate_per_key, materialize_if_needed
from shelflens.sources.deliveries import parse_records
from shelflens.sources.schemas import LISTING_DETAILS, LISTING_FIELDS
from shelflens.sources.tables import read_tables

_OLD, _NEW, _BOTH = 0b01, 0b10, 0b11


def _compare_values(listings: DataFrame) -> DataFrame:
    """Return two bitmasks per app: the ``sides`` it appears on and the ``changed`` fields whose values differ."""
    field_bit = F.when(
        F.col("sides") != _BOTH, F.expr("shiftleft(1, field)")
    ).otherwise(0)
    return (
        listings.select(
            "app",
            "side",
            F.posexplode(F.array(*LISTING_DETAILS)).alias("field", "value"),
        )
        .groupBy("app", "field", "value")
        .agg(F.bit_or("side").alias("sides"))
        .groupBy("app")
        .agg(F.bit_or("sides").alias("sides"), F.bit_or(field_bit).alias("changed"))
    )


def diff_catalogues(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the apps that were added, dropped or changed, along with the changed fields.

    An app can have many listings on each side, so a field counts as changed when any of its values, including
    null, occurs on only one side. The comparison groups by value, so an app's values are never collected.
    """
    combined = (
        materialize_if_needed(new)
        .withColumn("side", F.lit(_NEW))
        .unionByName(old.withColumn("side", F.lit(_OLD)))
    )
    apps = aggregate_per_key(
        combined.filter("app IS NOT NULL"), ["app"], _compare_values
    )
    sides = F.col("sides")
    changed_columns = F.filter(
        F.lit(list(LISTING_DETAILS)),
        lambda _, index: (sides == _BOTH) & (F.getbit("changed", index) == 1),
    )
    return apps.filter("changed != 0").select(
        "app",
        F.when(sides == _NEW, "added")
        .when(sides == _OLD, "dropped")
        .otherwise("changed")
        .alias("change_kind"),
        changed_columns.alias("changed_columns"),
    )


def catalogue_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the delivered catalogue against the stored one: added, dropped and changed apps, with changed fields."""
    apps, lines = read_tables(spark, data_dir, "apps", "app_csv_lines")
    return diff_catalogues(
        apps, parse_records(lines, LISTING_FIELDS).select(*LISTING_FIELDS)
    )
