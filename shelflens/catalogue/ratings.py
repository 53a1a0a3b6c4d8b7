"""Rating distributions across catalogue categories."""

from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.catalogue.listings import HIGH_RATING_THRESHOLD, with_primary_category
from shelflens.functions.aggregates import pooled_mean
from shelflens.functions.numbers import finite_number
from shelflens.reviews.scores import polarity_per_app
from shelflens.sources.tables import read_table, read_tables

CUBE_DIMENSIONS = ("category", "app_type", "content_rating")
RATING_BAND_LOWER_BOUNDS = {
    "below_2": -inf,
    "from_2": 2.0,
    "from_3": 3.0,
    "from_4": 4.0,
    "from_5": 5.0,
}


def _with_rating(apps: DataFrame) -> DataFrame:
    return with_primary_category(apps).withColumn("rating", finite_number("rating"))


def summarise_cube(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build a cube of listing and app counts, mean rating and mean sentiment; rolled-up dimensions are null.

    The means weight all listings equally. Listings are pre-aggregated per app and cell before the join. Only apps
    in multiple cells can be double-counted, so only their names are carried into the cube for the distinct count.
    """
    per_app = (
        _with_rating(apps)
        .groupBy("app", *CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("listings"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated"),
        )
        .join(polarity_per_app(reviews), "app", "left")
        .withColumns(
            {
                "shared_app": F.when(
                    F.count("*").over(Window.partitionBy("app")) > 1, F.col("app")
                ),
                "sentiment_sum": F.col("listings") * F.col("average_polarity"),
                "reviewed": F.when(F.isnotnull("average_polarity"), F.col("listings")),
            }
        )
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("listings", "rating_sum", "rated", "sentiment_sum", "reviewed")
    )
    return (
        per_app.groupBy(*CUBE_DIMENSIONS, "shared_app")
        .agg(F.count_if(F.isnull("shared_app")).alias("own_apps"), *sum_exprs)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.sum("listings").alias("listing_count"),
            (F.sum("own_apps") + F.count_distinct("shared_app")).alias("app_count"),
            pooled_mean("rating_sum", "rated").alias("average_rating"),
            pooled_mean("sentiment_sum", "reviewed").alias(
                "average_sentiment_polarity"
            ),
        )
    )


def tabulate_rating_bands(apps: DataFrame) -> DataFrame:
    """Return each category's listing count per rating band and the share of rated listings that are highly rated."""
    rating = F.col("rating")
    band_bounds = zip(
        RATING_BAND_LOWER_BOUNDS, pairwise([*RATING_BAND_LOWER_BOUNDS.values(), inf])
    )
    return (
        _with_rating(apps)
        .groupBy("category")
        .agg(
            F.count_if(rating.isNull()).alias("unrated"),
            *(
                F.count_if((rating >= lower) & (rating < upper)).alias(band)
                for band, (lower, upper) in band_bounds
            ),
            F.try_divide(
                F.count_if(rating >= HIGH_RATING_THRESHOLD), F.count(rating)
            ).alias("best_share"),
        )
    )


def compare_free_and_paid(apps: DataFrame) -> DataFrame:
    """Compute the mean ratings of free and paid apps per category, and the standard error of their difference.

    Each app counts once per app type, using its highest rating. The standard error does not assume equal variances.
    """
    rated_apps = (
        _with_rating(apps)
        .filter("app_type IN ('Free', 'Paid')")
        .groupBy("category", "app_type", "app")
        .agg(F.max("rating").alias("rating"))
        .filter("rating IS NOT NULL")
    )
    free_rating, paid_rating = (
        F.when(F.col("app_type") == app_type, F.col("rating"))
        for app_type in ("Free", "Paid")
    )
    return rated_apps.groupBy("category").agg(
        F.count(free_rating).alias("free_count"),
        F.count(paid_rating).alias("paid_count"),
        F.avg(free_rating).alias("free_mean"),
        F.avg(paid_rating).alias("paid_mean"),
        F.sqrt(
            sum(
                F.try_divide(F.var_samp(c), F.count(c))
                for c in (free_rating, paid_rating)
            )
        ).alias("standard_error"),
    )


def catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listings, rating and sentiment by category, app type and content rating, with all subtotals."""
    return summarise_cube(*read_tables(spark, data_dir, "apps", "app_reviews"))


def rating_band_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each category's listings by rating band."""
    return tabulate_rating_bands(read_table(spark, data_dir, "apps"))


def free_paid_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of free and paid apps in each category."""
    return compare_free_and_paid(read_table(spark, data_dir, "apps"))
