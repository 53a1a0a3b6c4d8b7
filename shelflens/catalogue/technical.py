"""Sizes, OS requirements and update dates of listed apps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.catalogue.listings import with_primary_category
from shelflens.functions.listing import (
    install_count,
    long_form_date,
    os_version,
    size_in_megabytes,
)
from shelflens.operators.cleaning import drop_incomplete
from shelflens.operators.quantiles import add_cumulative_counts
from shelflens.sources.tables import read_table

# A minor version has at most four digits, so major * 10000 + minor gives a single numeric sort key.
_MINORS_PER_MAJOR = 10_000


def normalise_units(apps: DataFrame) -> DataFrame:
    """Return every listing with its size in megabytes, minimum install count and minimum OS version."""
    major, minor = os_version("android_ver")
    return apps.select(
        "app",
        "app_size",
        "installs",
        "android_ver",
        size_in_megabytes("app_size").alias("size_mb"),
        install_count("installs").alias("min_installs"),
        major.alias("os_major"),
        minor.alias("os_minor"),
    )


def compute_os_coverage(apps: DataFrame) -> DataFrame:
    """For each category and OS version, count apps with that minimum version and apps compatible with it."""
    major, minor = os_version("android_ver")
    min_versions = (
        with_primary_category(apps)
        .groupBy("category", "app")
        .agg(F.min(major * _MINORS_PER_MAJOR + minor).alias("version"))
        .filter("version IS NOT NULL")
    )
    return add_cumulative_counts(
        min_versions.groupBy("category", "version").count(), ["category"], "version"
    ).selectExpr(
        "category",
        f"int(version DIV {_MINORS_PER_MAJOR}) AS os_major",
        f"version % {_MINORS_PER_MAJOR} AS os_minor",
        "count AS app_count",
        "count_below + count AS installable_count",
        "(count_below + count) / group_count AS installable_share",
    )


def count_by_update_month(apps: DataFrame) -> DataFrame:
    """Count apps by the month of their latest update, with running totals and missing months zero-filled.

    The unpartitioned windows process at most one row per calendar month, regardless of the number of apps.
    """
    monthly_counts = (
        drop_incomplete(apps)
        .groupBy("app")
        .agg(F.trunc(F.max(long_form_date("last_updated")), "month").alias("month"))
        .filter("month IS NOT NULL")
        .groupBy("month")
        .count()
    )
    month_window = Window.orderBy("month")
    running_totals = monthly_counts.withColumns(
        {
            "cumulative_count": F.sum("count").over(month_window),
            "all_apps": F.sum("count").over(Window.partitionBy()),
            "gap_end": F.coalesce(
                F.add_months(F.lead("month").over(month_window), -1), "month"
            ),
        }
    )
    month_offset = F.explode(F.expr("sequence(0, int(months_between(gap_end, month)))"))
    return running_totals.withColumn("months_on", month_offset).selectExpr(
        "add_months(month, months_on) AS update_month",
        "if(months_on = 0, count, 0) AS app_count",
        "cumulative_count",
        "cumulative_count / all_apps AS cumulative_share",
    )


def catalogue_in_true_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise size, installs and OS version to comparable values, which the standard cleaning does not do."""
    return normalise_units(read_table(spark, data_dir, "apps"))


def os_version_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the share of each category's apps that can be installed on each OS version."""
    return compute_os_coverage(read_table(spark, data_dir, "apps"))


def update_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure catalogue staleness by counting apps by the month of their last update."""
    return count_by_update_month(read_table(spark, data_dir, "apps"))
