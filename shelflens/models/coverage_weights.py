"""Raking weights that make the reviewed listings representative of the whole catalogue.

Raking (iterative proportional fitting) repeatedly rescales the weights to match the catalogue's totals by
category, then type, then install band. Listings with the same three values share a weight, so the catalogue
is first aggregated to one cell per combination. A cell's weight is the product of one factor per margin, so
each iteration updates only the factor tables and leaves the cells unchanged.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import with_primary_category
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import materialize

MARGINS = ("category", "app_type", "installs")


def count_cells(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count complete listings, and those whose app has a review, for each combination of margin values."""
    reviewed_apps = reviews.select("app").distinct().withColumn("reviewed", F.lit(True))
    return (
        with_primary_category(apps)
        .groupBy("app", *MARGINS)
        .count()
        .join(reviewed_apps, "app", "left")
        .groupBy(*MARGINS)
        .agg(
            F.sum("count").alias("listing_count"),
            F.expr("sum(if(reviewed, count, 0)) AS reviewed_count"),
        )
    )


def _with_weights(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """Join each margin's factors to the cells and add their product as ``weight``."""
    for margin, table in factors.items():
        cells = cells.join(table.toDF(margin, f"{margin}_factor"), margin)
    return cells.selectExpr(
        "*",
        " * ".join(["1D", *(f"{margin}_factor" for margin in factors)]) + " AS weight",
    )


def _update_factors(
    cells: DataFrame, factors: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run one raking iteration, fitting each margin to its target totals while holding the other two fixed."""
    for margin in MARGINS:
        other_factors = {
            other: table for other, table in factors.items() if other != margin
        }
        factor = F.expr(
            f"max({margin}_target) / sum(weight * reviewed_count) AS factor"
        )
        factors = other_factors | {
            margin: _with_weights(cells, other_factors)
            .groupBy(F.col(margin).alias("value"))
            .agg(factor)
        }
    labelled = (
        table.withColumn("margin", F.lit(margin)) for margin, table in factors.items()
    )
    all_factors = materialize(reduce(DataFrame.union, labelled))
    return {
        margin: all_factors.filter(F.col("margin") == margin).drop("margin")
        for margin in MARGINS
    }


def rake(cells: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Return the cells that have reviewed listings, with the raked ``weight`` per reviewed listing."""
    cells = materialize(cells)
    reviewed = cells.filter("reviewed_count > 0")
    for margin in MARGINS:
        reviewed = reviewed.join(
            cells.groupBy(margin).agg(F.sum("listing_count").alias(f"{margin}_target")),
            margin,
        )
    reviewed, factors = materialize(reviewed), {}
    for _ in range(num_iterations):
        factors = _update_factors(reviewed, factors)
    return _with_weights(reviewed, factors).select(*cells.columns, "weight")


def review_coverage_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the reviewed listings so that sentiment metrics represent all apps, not just the popular ones."""
    return rake(count_cells(*read_tables(spark, data_dir, "apps", "app_reviews")))
