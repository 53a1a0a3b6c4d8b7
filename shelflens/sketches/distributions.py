"""Approximate polarity quantiles per app and the most frequent phrases in complaints."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.functions.text import words
from shelflens.reviews.scores import filter_complaints, with_polarity
from shelflens.sources.tables import read_table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A frequent-items sketch that tracks n items overestimates a count by at most this factor times total / n.
_SKETCH_ERROR = 3.5


def estimate_polarity_quantiles(
    reviews: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return each app's scored review count and approximate p10, p50 and p90 polarity (always observed values)."""
    quantiles = F.percentile_approx(
        "polarity", list(QUANTILES.values()), ceil(1 / rank_error)
    )
    return (
        with_polarity(reviews)
        .dropna(subset=["app", "polarity"])
        .groupBy("app")
        .agg(
            F.count("*").alias("scored_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def frequent_phrases(
    reviews: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find the bigrams that account for at least ``min_share`` of all bigrams in the reviews.

    Counts are never underestimated, so no frequent bigram is missed, and any overestimate is less than
    ``max_error`` of the total. Only sketches are shuffled, and they are merged in two stages so that no task
    receives one from every input partition. The final stage groups by a constant key because Spark cannot
    merge an empty set of sketches.
    """
    # With an inner explode, Spark would infer a filter on the array and tokenize every text three times.
    bigrams = (
        reviews.select(words("translated_review").alias("words"))
        .select("words", F.posexplode_outer("words").alias("position", "word"))
        .filter("position > 0")
        .selectExpr("concat(words[position - 1], ' ', word) AS phrase")
    )
    bucket_id = F.spark_partition_id() % settings.shuffle_partitions(
        reviews.sparkSession
    )
    max_items_tracked = ceil(_SKETCH_ERROR / max_error)
    top_k = ceil(1 / (min_share - max_error))
    return (
        bigrams.withColumn("lane", bucket_id)
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"),
            F.count("*").alias("total"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total_count"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (phrase, count_estimate)",
            "total_count",
        )
        .filter(F.col("count_estimate") / F.col("total_count") >= min_share)
    )


def approx_app_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 review polarity of every app, regardless of its review volume."""
    return estimate_polarity_quantiles(read_table(spark, data_dir, "app_reviews"))


def approx_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent bigrams in negative reviews, with estimated counts."""
    return frequent_phrases(
        filter_complaints(read_table(spark, data_dir, "app_reviews"))
    )
