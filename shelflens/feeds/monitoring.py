"""Daily monitoring metrics for the review feed, and sampling for manual inspection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.feeds.events import get_polarity_events, deduplicate_reviews
from shelflens.functions.times import interval_literal
from shelflens.sources.tables import read_table

LATENESS_THRESHOLDS = {
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}


def compute_rolling_sentiment(feed: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute daily, rolling and cumulative review counts and mean polarity per app and day with reviews.

    Reviews are pre-aggregated by day, so each app's window partition has at most one row per calendar day.
    """
    daily_totals = (
        get_polarity_events(feed)
        .groupBy("app", F.to_date("posted_at").alias("posted_day"))
        .agg(F.count("*").alias("day_count"), F.sum("polarity").alias("day_sum"))
    )
    app_window = Window.partitionBy("app").orderBy(F.unix_date("posted_day"))
    metrics = [
        F.col("day_count"),
        (F.col("day_sum") / F.col("day_count")).alias("day_polarity"),
    ]
    for prefix, start in (
        ("rolling", 1 - window_days),
        ("total", Window.unboundedPreceding),
    ):
        frame = app_window.rangeBetween(start, Window.currentRow)
        count = F.sum("day_count").over(frame)
        metrics += [
            count.alias(f"{prefix}_count"),
            (F.sum("day_sum").over(frame) / count).alias(f"{prefix}_polarity"),
        ]
    return daily_totals.select("app", "posted_day", *metrics)


def measure_lateness(feed: DataFrame) -> DataFrame:
    """Count deliveries, distinct reviews, and undated, early and late reviews per arrival day."""
    delay = F.col("delay")
    reviews = feed.groupBy(
        "review_id",
        F.to_date("received_at").alias("received_day"),
        (F.col("received_at") - F.col("posted_at")).alias("delay"),
    ).count()
    return reviews.groupBy("received_day").agg(
        F.sum("count").alias("delivery_count"),
        F.count("*").alias("review_count"),
        F.count_if(delay.isNull()).alias("undated_count"),
        F.count_if(delay < interval_literal(timedelta(0))).alias("early_count"),
        *(
            F.count_if(delay > interval_literal(threshold)).alias(f"over_{name}_count")
            for name, threshold in LATENESS_THRESHOLDS.items()
        ),
        F.max(delay).cast("decimal(20,6)").cast("double").alias("max_delay_seconds"),
    )


def sample_reviews(feed: DataFrame, per_app: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``per_app`` reviews with text from each app and add their sampling weights.

    Ranking by a hash of the ID makes the sample uniform and independent of row order and redeliveries. Each
    task emits only its top-ranked reviews per app, and that small subset is then deduplicated.
    """
    candidates = feed.dropna(subset=["app", "translated_review"])
    sample_window = Window.partitionBy("app").orderBy(
        F.xxhash64("review_id", F.lit(seed)), "review_id"
    )
    top_ranked = candidates.withColumn(
        "place", F.dense_rank().over(sample_window)
    ).filter(F.col("place") <= per_app)
    sample = deduplicate_reviews(top_ranked, "app", "translated_review", "sentiment")
    review_counts = deduplicate_reviews(candidates, "app").groupBy("app").count()
    weight = F.greatest(F.col("count") / per_app, F.lit(1.0))
    return sample.join(review_counts, "app").select(
        *sample.columns, weight.alias("weight")
    )


def rolling_app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each app's daily, 28-day rolling and cumulative sentiment."""
    return compute_rolling_sentiment(read_table(spark, data_dir, "review_feed"))


def review_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the review feed per arrival day for redeliveries, missing timestamps and late-arriving reviews."""
    return measure_lateness(read_table(spark, data_dir, "review_feed"))


def review_sample_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 20 reviews per app for manual label validation."""
    return sample_reviews(read_table(spark, data_dir, "review_feed"))
