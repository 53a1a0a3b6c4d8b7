"""Reviews posted around the time an app's removal was detected.

Either side may arrive arbitrarily late, so a stream-stream join would keep every review in the state store
indefinitely and fetch them one by one. Instead, events are appended to a narrow Parquet table partitioned by week,
and each batch is joined with the partitions within its join window. The query itself is stateless.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.functions.numbers import isin_numbers
from shelflens.functions.times import interval_literal, period_number
from shelflens.operators.grid_join import grid_join
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.feeds import replay_feeds
from shelflens.storage.batch_log import VERSION, BatchLog
from shelflens.storage.folders import output_folder, temporary_folder
from shelflens.streaming.runtime import apply_updates, await_all

JOIN_WINDOW = timedelta(weeks=1)

_PAIR_SCHEMA = (
    "crawl_id bigint, review_id bigint, app string, crawled_at timestamp_ntz, posted_at timestamp_ntz, "
    "sentiment string"
)


def _pairs(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/reviews_around_removal", _PAIR_SCHEMA)


def open_arrival_log(spark: SparkSession, folder: str) -> BatchLog:
    """Open the log of all received removals and reviews, partitioned by event-time ``period``."""
    return BatchLog(
        spark,
        f"{folder}/arrivals",
        f"{_PAIR_SCHEMA}, period bigint",
        partition_by=["period"],
    )


def _union_arrivals(crawls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union removals and timestamped reviews into one stream and add the event-time ``period``."""
    removals = crawls.filter("removed").select("crawl_id", "app", "crawled_at")
    return (
        removals.unionByName(
            reviews.select("review_id", "app", "posted_at", "sentiment"),
            allowMissingColumns=True,
        )
        .withColumn(
            "period", period_number(F.coalesce("crawled_at", "posted_at"), JOIN_WINDOW)
        )
        .dropna(subset=["app", "period"])
    )


def filter_adjacent_periods(events: DataFrame, version: int) -> DataFrame:
    """Return the events in or adjacent to this batch's periods. The filter enables partition pruning."""
    batch_periods = (
        events.filter(F.col(VERSION) == version).select("period").distinct().collect()
    )
    return events.filter(
        isin_numbers(
            "period",
            {row.period + offset for row in batch_periods for offset in (-1, 0, 1)},
        )
    )


def find_new_pairs(events: DataFrame, version: int, temp_dir: str) -> DataFrame:
    """Return the removal-review pairs where at least one side first arrived in batch ``version``."""
    candidates = filter_adjacent_periods(events, version)
    is_new = F.min(VERSION) == version
    # New removals match both existing and new reviews; existing removals match only new reviews.
    removals = materialize_if_needed(
        candidates.filter("crawl_id IS NOT NULL")
        .groupBy("crawl_id", "app", "crawled_at", "period")
        .agg(
            F.when(is_new, F.lit([True, False]))
            .otherwise(F.lit([True]))
            .alias("sought")
        )
        .withColumn("period", F.explode(F.expr("sequence(period - 1, period + 1)")))
        .select(
            "crawl_id",
            "app",
            "crawled_at",
            "period",
            F.explode("sought").alias("new_review"),
        ),
        temp_dir,
    )
    removal_keys = removals.select("app", "period").distinct()
    reviews = materialize_if_needed(
        skew_join(
            candidates.filter("review_id IS NOT NULL"),
            removal_keys,
            removal_keys.columns,
            "left_semi",
        )
        .groupBy("review_id", "app", "posted_at", "sentiment", "period")
        .agg(is_new.alias("new_review")),
        temp_dir,
    )
    pairs = grid_join(reviews, removals, ["app", "period", "new_review"])
    return pairs.filter(
        F.abs(F.col("posted_at") - F.col("crawled_at")) <= interval_literal(JOIN_WINDOW)
    )


def start(
    crawls: DataFrame, reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Join each removal to its app's reviews posted within a week of it, appending pairs once both sides arrive."""
    spark = crawls.sparkSession
    arrival_log = open_arrival_log(spark, folder)
    pair_log = _pairs(spark, folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        arrival_log.append(
            batch_id,
            batch_df.hint("rebalance", "period").sortWithinPartitions("period", "app"),
        )
        with temporary_folder(spark, "pairs") as temp_dir:
            pair_log.append(
                batch_id, find_new_pairs(arrival_log.read(), batch_id, temp_dir)
            )
        arrival_log.fold()
        pair_log.fold()

    return apply_updates(
        _union_arrivals(crawls, reviews),
        process_batch,
        f"{folder}/checkpoint",
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored removal-review pairs."""
    return _pairs(spark, folder).read().drop(VERSION)


def stream_reviews_around_removal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join both feeds to find reviews posted within a week of a crawl that detected their app's removal."""
    folder = output_folder(spark, output_dir, "stream_reviews_around_removal")
    await_all(start(*replay_feeds(spark, data_dir, folder), folder))
    return read(spark, folder)
