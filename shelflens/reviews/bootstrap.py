"""Estimate the uncertainty of the genre sentiment ranking with a Poisson bootstrap over apps.

Each resample gives an app one Poisson(1) weight, shared by all its genres. The weight is derived from a hash of
the app and resample number, so it needs no coordination and is deterministic across row orders and retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.catalogue.listings import app_genres
from shelflens.functions.aggregates import weighted_mean
from shelflens.reviews.scores import polarity_per_app
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import materialize

# The probability of a larger weight is below 1e-10.
_MAX_POISSON_WEIGHT = 12
# Floating-point error depends on summation order, so round before ranking to let equal means tie.
_RANKING_DECIMALS = 12


def _poisson_weight(*keys: str) -> Column:
    """Draw a deterministic Poisson(1) weight by inverse transform sampling on the hash of the keys."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(weight) for weight in range(_MAX_POISSON_WEIGHT)
    )
    hash_expr = f"xxhash64({', '.join(keys)})"
    return F.expr(
        " + ".join(
            f"int({hash_expr} >= {round(probability * 2**64) - 2**63}L)"
            for probability in cdf
        )
    )


def bootstrap_genres(
    apps: DataFrame, reviews: DataFrame, n_resamples: int = 1000, top_n: int = 10
) -> DataFrame:
    """Return each genre's mean of per-app polarities, 95% confidence interval and probability of a ``top_n`` rank.

    Each task partially aggregates its apps for all resamples, so only sums per genre and resample are shuffled.
    """
    app_scores = app_genres(apps).join(polarity_per_app(reviews), "app")
    app_scores = materialize(
        app_scores.selectExpr(
            "genre", "xxhash64(app) AS app", "average_polarity AS polarity"
        )
    )
    rank_window = Window.partitionBy("resample").orderBy(
        F.round("mean", _RANKING_DECIMALS).desc()
    )
    bootstrap_stats = (
        app_scores.repartition(settings.shuffle_partitions(apps.sparkSession), "app")
        .withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(n_resamples))))
        .withColumn("weight", _poisson_weight("app", "resample"))
        .groupBy("resample", "genre")
        .agg(weighted_mean("polarity", "weight").alias("mean"))
        .filter("mean IS NOT NULL")
        .withColumn("in_top", F.rank().over(rank_window) <= top_n)
        .groupBy("genre")
        .agg(
            F.percentile("mean", [0.025, 0.975]).alias("limits"),
            (F.count_if("in_top") / n_resamples).alias("chance"),
        )
    )
    observed_stats = app_scores.groupBy("genre").agg(
        F.count("*").alias("app_count"),
        F.avg("polarity").alias("average_polarity"),
        F.min("polarity").alias("lowest"),
        F.max("polarity").alias("highest"),
    )
    return observed_stats.join(bootstrap_stats, "genre", "left").selectExpr(
        "genre",
        "app_count",
        "average_polarity",
        "least(highest, greatest(lowest, limits[0])) AS polarity_low",
        "greatest(lowest, least(highest, limits[1])) AS polarity_high",
        "coalesce(chance, 0) AS top_ten_chance",
    )


def genre_sentiment_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for each genre's sentiment and its probability of ranking in the top ten."""
    return bootstrap_genres(*read_tables(spark, data_dir, "apps", "app_reviews"))
