"""Price, revenue and install concentration metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import with_primary_category
from shelflens.functions.listing import euro_price, install_count, split_list
from shelflens.operators.quantiles import add_cumulative_counts, exact_quantiles
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.tables import read_table


def _paid_listings(apps: DataFrame) -> DataFrame:
    """Return complete listings with a positive euro price, in whole ``cents`` to keep sums and thresholds exact."""
    return (
        with_primary_category(apps)
        .withColumn("cents", F.rint(euro_price("price") * 100))
        .filter("cents > 0")
    )


def estimate_revenue(apps: DataFrame) -> DataFrame:
    """Estimate revenue per genre as price times minimum installs, using each paid app's highest-revenue listing."""
    app_revenues = (
        _paid_listings(apps)
        .select(
            "app", "genres", (F.col("cents") * install_count("installs")).alias("cents")
        )
        .withColumn("genre", F.explode(split_list("genres")))
        .groupBy("genre", "app")
        .agg(F.max("cents").alias("cents"))
        .filter("cents IS NOT NULL")
    )
    return app_revenues.groupBy("genre").agg(
        F.count("*").alias("app_count"),
        (F.sum("cents") / 100).alias("revenue_eur"),
        (F.max("cents") / 100).alias("largest_revenue_eur"),
    )


def compute_install_concentration(apps: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of installs and the install share of the top 1% of apps per category.

    Apps with equal installs have consecutive ranks, so both metrics come from the histogram without sorting apps.
    """
    app_installs = (
        with_primary_category(apps)
        .groupBy("category", "app")
        .agg(F.max(install_count("installs")).alias("installs"))
        .filter("installs IS NOT NULL")
    )
    installs, count, count_below, count_above = map(
        F.col, ("installs", "count", "count_below", "count_above")
    )
    top_app_count = F.least(
        count, F.greatest(F.ceil(F.col("group_count") / 100) - count_above, F.lit(0))
    )
    totals = (
        add_cumulative_counts(
            app_installs.groupBy("category", "installs").count(),
            ["category"],
            "installs",
        )
        .groupBy("category")
        .agg(
            F.sum(count).alias("app_count"),
            F.sum(installs * count).alias("total_installs"),
            F.sum(installs.cast("decimal(38,0)") * count * (count_below - count_above))
            .cast("double")
            .alias("inequality"),
            F.sum(installs * top_app_count).alias("top_installs"),
        )
    )
    return totals.selectExpr(
        "category",
        "app_count",
        "total_installs",
        "try_divide(inequality / app_count, total_installs) AS gini",
        "try_divide(top_installs, total_installs) AS top_percent_share",
    )


def find_price_outliers(apps: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return paid apps priced more than ``iqr_multiplier`` times the IQR above their category's third quartile."""
    prices = materialize_if_needed(
        _paid_listings(apps)
        .groupBy("category", "app")
        .agg(F.max("cents").alias("cents"))
    )
    histogram = prices.groupBy("category", "cents").count()
    quartiles = exact_quantiles(
        histogram, ["category"], "cents", {"q1": 0.25, "q3": 0.75}
    )
    return (
        skew_join(prices, quartiles, ["category"])
        .filter(
            F.col("cents") > F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
        )
        .selectExpr(
            "category",
            "app",
            "cents / 100 AS price_eur",
            "q1 / 100 AS q1",
            "q3 / 100 AS q3",
        )
    )


def paid_revenue_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a lower bound on the gross euro revenue of each genre's paid apps."""
    return estimate_revenue(read_table(spark, data_dir, "apps"))


def install_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's installs are among its top apps."""
    return compute_install_concentration(read_table(spark, data_dir, "apps"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag paid apps that are priced far above the rest of their category."""
    return find_price_outliers(read_table(spark, data_dir, "apps"))
