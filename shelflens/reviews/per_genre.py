"""Review sentiment aggregated by app genre and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import app_genre_sets, with_primary_category
from shelflens.functions.aggregates import pooled_mean, weighted_mean
from shelflens.functions.listing import LIST_SEPARATOR, split_list
from shelflens.functions.numbers import clamp, parse_count, finite_number, isin_numbers
from shelflens.operators.cleaning import drop_incomplete
from shelflens.operators.quantiles import (
    add_cumulative_counts,
    is_quantile_boundary,
    exact_quantiles,
)
from shelflens.operators.skew import skew_join
from shelflens.reviews.scores import polarity_per_app, with_polarity
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BINS_PER_UNIT = 1024
# Relative tolerance for treating means as equal, since means of equal scores can differ by floating-point error.
_MEAN_TOLERANCE = 1e-13


def compute_weighted_genre_metrics(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each genre's app count, unweighted and vote-weighted mean rating, and pooled mean review polarity.

    Each app is counted once, with or without reviews, using the rating of its most reviewed listing.
    """
    parsed = drop_incomplete(apps).withColumns(
        {"votes": parse_count("reviews"), "rating": finite_number("rating")}
    )
    rated_listing = F.when(
        F.expr("votes IS NOT NULL AND rating IS NOT NULL"), F.struct("votes", "rating")
    )
    per_app = (
        parsed.withColumn("genre", F.explode(split_list("genres")))
        .groupBy("app")
        .agg(
            F.collect_set("genre").alias("genres"),
            F.max(rated_listing).alias("listing"),
        )
    )
    return (
        per_app.join(polarity_per_app(reviews), "app", "left")
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre")
        .agg(
            F.count("*").alias("app_count"),
            F.avg("listing.rating").alias("average_rating"),
            weighted_mean("listing.rating", "listing.votes").alias("weighted_rating"),
            F.coalesce(F.sum("scored_count"), F.lit(0)).alias("scored_reviews"),
            pooled_mean("polarity_sum", "scored_count").alias("review_polarity"),
        )
    )


def _locate_quartile_bins(binned: DataFrame) -> DataFrame:
    """Build a histogram per genre and flag the bins that contain a quartile boundary as ``deciding``."""
    histogram = (
        binned.groupBy("genres", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("genre", F.explode(split_list("genres")))
        .groupBy("genre", "bin")
        .agg(F.sum("count").alias("count"))
    )
    cumulative = add_cumulative_counts(histogram, ["genre"], "bin", few_values=True)
    return cumulative.select(
        "genre",
        "bin",
        "count",
        is_quantile_boundary(QUARTILES.values()).alias("deciding"),
    )


def _count_values_in_bins(bins: DataFrame, binned: DataFrame) -> DataFrame:
    """Count the occurrences of each polarity value in the given (genre, bin) pairs."""
    bin_numbers = [row.bin for row in bins.select("bin").distinct().collect()]
    return (
        binned.filter(isin_numbers("bin", bin_numbers))
        .withColumn("genre", F.explode(split_list("genres")))
        .join(bins, ["genre", "bin"], "left_semi")
        .groupBy("genre", "polarity")
        .agg(F.sum("count").alias("count"))
    )


def polarity_quartiles(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute exact polarity quartiles for each genre over all its apps' reviews.

    A fixed-size histogram locates the few bins that contain a genre's quartiles. Only those bins are resolved
    to individual values, which avoids sorting most reviews or exploding them by genre.
    """
    genre_lists = app_genre_sets(apps).withColumn(
        "genres", F.array_join("genres", LIST_SEPARATOR)
    )
    polarity_counts = (
        with_polarity(reviews)
        .groupBy("app", "polarity")
        .agg(F.count("polarity").alias("count"))
    )
    scores = skew_join(
        polarity_counts.filter("count > 0"),
        genre_lists,
        ["app"],
        counted_in=reviews.select("app"),
    )
    bin_number = F.floor(clamp("polarity", -1, 1) * _BINS_PER_UNIT)
    binned = materialize(
        scores.select("genres", bin_number.alias("bin"), "polarity", "count")
    )

    bins = materialize(_locate_quartile_bins(binned))
    coarse_bins = bins.filter("NOT deciding").select(
        "genre", F.col("bin") / _BINS_PER_UNIT, "count"
    )
    histogram = _count_values_in_bins(bins.filter("deciding"), binned).union(
        coarse_bins
    )
    return exact_quantiles(
        histogram, ["genre"], "polarity", QUARTILES
    ).withColumnRenamed("group_count", "review_count")


def correlate_rating_and_sentiment(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares regression of app rating on mean polarity per category.

    The slope and intercept are null if polarity is constant. The correlation is null if either variable is constant.
    """
    app_metrics = (
        with_primary_category(apps)
        .groupBy("category", "app")
        .agg(F.max(finite_number("rating")).alias("rating"))
        .filter("rating IS NOT NULL")
        .join(polarity_per_app(reviews), "app")
    )
    x, y = F.col("average_polarity"), F.col("rating")
    x_varies = F.max(x) - F.min(x) > _MEAN_TOLERANCE * F.max(F.abs(x))
    y_varies = F.max(y) > F.min(y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return app_metrics.groupBy("category").agg(
        F.count("*").alias("app_count"),
        F.when(x_varies & y_varies, correlation).alias("correlation"),
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
    )


def weighted_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre metrics with apps deduplicated and weighted by reviews, avoiding the standard metrics' biases."""
    return compute_weighted_genre_metrics(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def genre_polarity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of review polarity for each genre."""
    return polarity_quartiles(*read_tables(spark, data_dir, "apps", "app_reviews"))


def rating_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation between apps' review sentiment and store rating for each category."""
    return correlate_rating_and_sentiment(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )
