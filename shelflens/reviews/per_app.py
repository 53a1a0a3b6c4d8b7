"""Per-app review statistics beyond mean polarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import HIGH_RATING_THRESHOLD
from shelflens.functions.aggregates import weighted_mean
from shelflens.functions.numbers import finite_number
from shelflens.functions.text import has_text
from shelflens.operators.cleaning import drop_incomplete
from shelflens.operators.ranking import top_per_group
from shelflens.reviews.scores import (
    LABELS,
    polarity_per_app,
    scored_reviews,
    with_polarity,
)
from shelflens.sources.schemas import REVIEW_FIELDS
from shelflens.sources.tables import read_table, read_tables


def profile_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute review counts by label, polarity summary statistics and mean subjectivity for each app."""
    return (
        with_polarity(reviews)
        .withColumn("subjectivity", finite_number("sentiment_subjectivity"))
        .groupBy("app")
        .agg(
            F.count("*").alias("review_count"),
            *(
                F.count_if(F.col("sentiment") == label).alias(f"{label.lower()}_count")
                for label in LABELS
            ),
            F.count("polarity").alias("scored_count"),
            F.avg("polarity").alias("average_polarity"),
            F.min("polarity").alias("min_polarity"),
            F.max("polarity").alias("max_polarity"),
            F.stddev_samp("polarity").alias("polarity_stddev"),
            F.avg("subjectivity").alias("average_subjectivity"),
        )
    )


def compare_deduplicated_averages(reviews: DataFrame) -> DataFrame:
    """Compute each app's scored review count and mean polarity before and after removing exact duplicates.

    Review texts are compared by SHA-256 hash to avoid shuffling the full text.
    """
    hashed = reviews.withColumn(
        "translated_review", F.unhex(F.sha2("translated_review", 256))
    )
    deduplicated = (
        scored_reviews(hashed).filter("app IS NOT NULL").groupBy(*REVIEW_FIELDS).count()
    )
    return (
        with_polarity(deduplicated)
        .groupBy("app")
        .agg(
            F.sum("count").alias("review_count"),
            weighted_mean("polarity", "count").alias("average_polarity"),
            F.count("*").alias("distinct_count"),
            F.avg("polarity").alias("distinct_average_polarity"),
        )
    )


def pick_extreme_reviews(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each app's ``top_n`` positive and ``top_n`` negative distinct texts, ranked by absolute polarity."""
    polarity = F.col("polarity")
    texts = (
        with_polarity(reviews)
        .filter(
            F.col("app").isNotNull() & has_text("translated_review") & (polarity != 0)
        )
        .groupBy(
            "app",
            F.when(polarity > 0, "positive").otherwise("negative").alias("side"),
            "translated_review",
        )
        .agg(F.max(F.abs(polarity)).alias("strength"))
    )
    top_reviews = top_per_group(
        texts, ["app", "side"], [F.desc("strength"), "translated_review"], top_n
    )
    return top_reviews.selectExpr(
        "app",
        "side",
        "place",
        "translated_review",
        "if(side = 'positive', strength, -strength) AS polarity",
    )


def find_overrated_apps(
    apps: DataFrame, reviews: DataFrame, min_scored_count: int = 3
) -> DataFrame:
    """Find apps whose maximum rating meets the high-rating threshold but whose scored reviews are mostly negative."""
    highly_rated = (
        drop_incomplete(apps)
        .groupBy("app")
        .agg(F.max(finite_number("rating")).alias("rating"))
        .filter(F.col("rating") >= HIGH_RATING_THRESHOLD)
    )
    mostly_negative = polarity_per_app(reviews).filter(
        (F.col("scored_count") >= min_scored_count)
        & (2 * F.col("negative_count") > F.col("scored_count"))
    )
    return highly_rated.join(mostly_negative, "app").select(
        "app", "rating", "scored_count", "negative_count", "average_polarity"
    )


def app_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app's reviews: label counts, polarity statistics and average subjectivity."""
    return profile_sentiment(read_table(spark, data_dir, "app_reviews"))


def repeat_free_app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate review rows affect each app's average sentiment."""
    return compare_deduplicated_averages(read_table(spark, data_dir, "app_reviews"))


def extreme_reviews_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's three most positive and three most negative review texts."""
    return pick_extreme_reviews(read_table(spark, data_dir, "app_reviews"))


def best_apps_with_bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly rated apps with mostly negative reviews."""
    return find_overrated_apps(*read_tables(spark, data_dir, "apps", "app_reviews"))
