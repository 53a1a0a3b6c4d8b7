"""Store-wide daily sentiment table, partitioned by posting date and backfilled per partition."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.feeds.events import deduplicate_reviews
from shelflens.functions.numbers import is_finite
from shelflens.functions.times import timestamp_ntz_literal
from shelflens.sources.tables import read_table
from shelflens.storage.folders import output_folder
from shelflens.storage.sinks import write_parquet

INITIAL_LOAD_CUTOFF = datetime(2024, 6, 1)

_SCHEMA = "posted_day date, review_count bigint, app_count bigint, average_polarity double, added_count bigint"


def _write_daily_partitions(
    feed: DataFrame, cutoff: datetime, path: str, keep_other_days: bool
) -> None:
    reviews = deduplicate_reviews(
        feed.filter("posted_at IS NOT NULL"),
        "app",
        F.to_date("posted_at").alias("posted_day"),
        F.when(is_finite("sentiment_polarity"), F.col("sentiment_polarity")).alias(
            "polarity"
        ),
        (F.col("received_at") >= timestamp_ntz_literal(cutoff)).alias("added"),
    )
    daily_stats = reviews.groupBy("posted_day").agg(
        F.count("*").alias("review_count"),
        F.count_distinct("app").alias("app_count"),
        F.avg("polarity").alias("average_polarity"),
        F.count_if("added").alias("added_count"),
    )
    # The data is small, but each row becomes its own file, so repartition to parallelise the write.
    daily_stats = daily_stats.repartition(
        settings.shuffle_partitions(feed.sparkSession)
    )
    write_parquet(
        daily_stats, path, ["posted_day"], keep_other_partitions=keep_other_days
    )


def build_daily_table(feed: DataFrame, cutoff: datetime, path: str) -> None:
    """Build the table from the reviews received before ``cutoff``."""
    _write_daily_partitions(
        feed.filter(F.col("received_at") < timestamp_ntz_literal(cutoff)),
        cutoff,
        path,
        keep_other_days=False,
    )


def backfill_daily_table(feed: DataFrame, cutoff: datetime, path: str) -> None:
    """Overwrite only the daily partitions that have a review received at or after ``cutoff``.

    Distinct app counts are not additive, so each affected day is recomputed from all its reviews. This also
    makes the load idempotent. Only the list of affected days is collected to the driver.
    """
    posted_day = F.to_date("posted_at")
    affected_days = (
        feed.filter(F.col("received_at") >= timestamp_ntz_literal(cutoff))
        .select(posted_day)
        .dropna()
        .distinct()
        .collect()
    )
    _write_daily_partitions(
        feed.filter(posted_day.isin([row[0] for row in affected_days])),
        cutoff,
        path,
        keep_other_days=True,
    )


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily sentiment table."""
    df = spark.read.schema(_SCHEMA).parquet(path)
    return df.select(
        "posted_day", "review_count", "app_count", "average_polarity", "added_count"
    )


def daily_sentiment_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Build the daily sentiment table as of ``cutoff``, then backfill only the days affected by later arrivals."""
    feed = read_table(spark, data_dir, "review_feed")
    path = output_folder(spark, output_dir, "daily_sentiment")
    build_daily_table(feed, cutoff, path)
    backfill_daily_table(feed, cutoff, path)
    return read_daily_table(spark, path)
