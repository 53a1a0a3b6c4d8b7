"""Reliability of average sentiment: small samples make app means noisy, and one app can dominate a genre's mean."""

from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import app_genre_sets
from shelflens.functions.numbers import clamp
from shelflens.operators.ranking import top_per_group
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.reviews.scores import polarity_per_app, with_polarity
from shelflens.sources.tables import read_table, read_tables
from shelflens.storage.folders import materialize


def _variance_components(app_stats: DataFrame) -> DataFrame:
    """Return one row with the global ``mean`` and the variances ``within`` and ``between`` apps (one-way ANOVA)."""
    totals = app_stats.selectExpr(
        "sum(scored_count * average_polarity) / sum(scored_count) AS mean",
        "try_divide(sum(scatter), sum(scored_count - 1)) AS within",
        "sum(scored_count * pow(average_polarity, 2)) AS squares",
        "sum(scored_count) AS reviews",
        "sum(pow(scored_count, 2)) / sum(scored_count) AS typical_count",
        "count(*) AS apps",
    )
    between_var = F.expr(
        "try_divide(squares - reviews * pow(mean, 2) - (apps - 1) * within, reviews - typical_count)"
    )
    return totals.select("mean", "within", clamp(between_var, 0, inf).alias("between"))


def shrink_averages(reviews: DataFrame) -> DataFrame:
    """Compute each app's mean of polarities in [-1, 1] and an empirical Bayes estimate shrunk toward the global mean.

    ``trust`` is the weight given to the app's own mean. If there are too few apps or reviews to separate
    between-app variance from noise, it is 1 and the standard error is null.
    """
    app_stats = materialize_if_needed(
        with_polarity(reviews)
        .filter("app IS NOT NULL AND abs(polarity) <= 1")
        .groupBy("app")
        .agg(
            F.count("*").alias("scored_count"),
            F.avg("polarity").alias("average_polarity"),
            (F.var_pop("polarity") * F.count("*")).alias("scatter"),
        )
    )
    global_stats = _variance_components(app_stats).select(F.struct("*")).scalar()
    sampling_var = F.col("store.within") / F.col("scored_count")
    return (
        app_stats.withColumn("store", global_stats)
        .withColumn(
            "doubt", F.try_divide(sampling_var, sampling_var + F.col("store.between"))
        )
        .selectExpr(
            "app",
            "scored_count",
            "average_polarity",
            "1 - coalesce(doubt, 0) AS trust",
            "average_polarity + coalesce(doubt, 0) * (store.mean - average_polarity) AS shrunk_polarity",
            "sqrt(doubt * store.between) AS standard_error",
        )
    )


def most_influential_apps(
    apps: DataFrame, reviews: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top apps by leave-one-out influence on mean polarity for each genre with multiple reviewed apps."""
    genre_apps = materialize(
        app_genre_sets(apps)
        .join(polarity_per_app(reviews), "app")
        .select(
            F.explode("genres").alias("genre"), "app", "scored_count", "polarity_sum"
        )
    )
    totals = genre_apps.groupBy("genre").agg(
        F.sum("scored_count").alias("reviews"), F.sum("polarity_sum").alias("total")
    )
    leave_one_out = skew_join(
        genre_apps, materialize_if_needed(totals), ["genre"]
    ).selectExpr(
        "genre",
        "app",
        "scored_count",
        "scored_count / reviews AS review_share",
        "total / reviews AS genre_polarity",
        "try_divide(total - polarity_sum, reviews - scored_count) AS polarity_without",
    )
    # Round so that equal influences tie regardless of floating-point summation order.
    influence = F.round(F.abs(F.col("genre_polarity") - F.col("polarity_without")), 12)
    top_apps = top_per_group(
        leave_one_out.dropna(), ["genre"], [influence.desc(), "app"], top_n
    )
    return top_apps.select("genre", "place", *leave_one_out.columns[1:])


def shrunk_app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's sentiment with shrinkage so that apps with few reviews are comparable to popular ones."""
    return shrink_averages(read_table(spark, data_dir, "app_reviews"))


def genre_sentiment_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five apps with the largest leave-one-out influence on each genre's review sentiment."""
    return most_influential_apps(*read_tables(spark, data_dir, "apps", "app_reviews"))
