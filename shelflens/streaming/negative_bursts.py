"""Detection of bursts of negative reviews per app.

Negative reviews are sessionized using ``MAX_GAP``, and a burst is a session with at least ``MIN_REVIEWS``
reviews. Spark's session windows require a watermark, which would drop late reviews, and they send all
reviews of an app to one task. Sessions are therefore stored in a table, and each batch is merged into it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.functions.numbers import is_finite
from shelflens.functions.times import interval_literal, period_number
from shelflens.sources.feeds import replay_feed
from shelflens.storage.folders import cached, output_folder
from shelflens.storage.keyed_table import KeyedTable
from shelflens.streaming.runtime import (
    apply_updates,
    await_all,
    deduplicate_review_stream,
)

MAX_GAP = timedelta(minutes=30)
MIN_REVIEWS = 5

_SPAN = (
    "app string, started_at timestamp_ntz, ended_at timestamp_ntz, review_count bigint"
)
_KEY = ["app", "started_at"]


def _open_bursts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/negative_bursts", f"{_SPAN}, average_polarity double", _KEY
    )


def _build_partial_sessions(reviews: DataFrame) -> DataFrame:
    """Pre-aggregate by app and ``MAX_GAP`` time bucket, since an app's reviews in one bucket share a session."""
    return (
        reviews.groupBy("app", period_number("posted_at", MAX_GAP).alias("slot"))
        .agg(
            F.min("posted_at").alias("started_at"),
            F.max("posted_at").alias("ended_at"),
            F.count("*").alias("review_count"),
            F.sum("sentiment_polarity").alias("polarity_sum"),
        )
        .drop("slot")
    )


def compute_session_updates(
    stored_sessions: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the sessions with new reviews, plus an ``absorbed`` tombstone for each superseded session start."""
    partial_sessions = stored_sessions.withColumn(
        "stored_start", F.col("started_at")
    ).unionByName(_build_partial_sessions(reviews), allowMissingColumns=True)
    app_window = Window.partitionBy("app").orderBy("started_at", "stored_start")
    prev_max_end = F.max("ended_at").over(
        app_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_sessions = (
        partial_sessions.withColumn(
            "after_gap", F.col("started_at") - prev_max_end > interval_literal(MAX_GAP)
        )
        .withColumn("run", F.count_if("after_gap").over(app_window))
        .groupBy("app", "run")
        .agg(
            F.min("started_at").alias("start"),
            F.max("ended_at").alias("ended_at"),
            F.sum("review_count").alias("review_count"),
            F.sum("polarity_sum").alias("polarity_sum"),
            F.collect_list("stored_start").alias("stored_starts"),
            F.bool_or(F.isnull("stored_start")).alias("grown"),
        )
        .filter("grown")
    )
    updates = merged_sessions.withColumn(
        "started_at", F.explode(F.array_union("stored_starts", F.array("start")))
    )
    is_superseded = F.col("started_at") != F.col("start")
    end_bucket = period_number("ended_at", MAX_GAP)
    return updates.withColumns(
        {"absorbed": is_superseded, "last_slot": end_bucket}
    ).drop("stored_starts")


def _filter_mergeable_sessions(sessions: KeyedTable, reviews: DataFrame) -> DataFrame:
    """Return the reviewed apps' sessions that end late enough to be merged. The scan skips files of older sessions.

    Sessions never shrink, so the filter never keeps a stale version of a session without its latest version.
    """
    [min_bucket] = reviews.agg(F.min(period_number("posted_at", MAX_GAP)) - 1).first()
    return sessions.rows_for(
        reviews.select("app").distinct(), among=F.col("last_slot") >= min_bucket
    )


def start(
    reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the bursts table. A late review can extend a burst or merge two bursts."""
    spark = reviews.sparkSession
    sessions = KeyedTable(
        spark,
        f"{folder}/negative_runs",
        f"{_SPAN}, polarity_sum double, last_slot bigint",
        _KEY,
    )
    bursts = _open_bursts_table(spark, folder)
    negative_reviews = reviews.dropna(subset=["app", "posted_at"]).filter(
        is_finite("sentiment_polarity") & (F.col("sentiment_polarity") < 0)
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with cached(batch_df), cached(
            compute_session_updates(
                _filter_mergeable_sessions(sessions, batch_df), batch_df
            )
        ) as updates:
            burst_sessions = updates.filter(F.col("review_count") >= MIN_REVIEWS)
            burst_updates = burst_sessions.withColumn(
                "average_polarity", F.col("polarity_sum") / F.col("review_count")
            )
            # Commit sessions last so that a batch retried before that commit recomputes the same updates.
            bursts.upsert(batch_id, burst_updates, delete_where="absorbed")
            sessions.upsert(batch_id, updates, delete_where="absorbed")

    deduplicated_reviews = deduplicate_review_stream(
        negative_reviews, "app", "posted_at", "sentiment_polarity"
    )
    return apply_updates(
        deduplicated_reviews, process_batch, f"{folder}/checkpoint", interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bursts, including those that are still open."""
    return _open_bursts_table(spark, folder).read()


def stream_negative_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of five or more negative reviews of an app, at most 30 minutes apart, as they stream in."""
    folder = output_folder(spark, output_dir, "stream_negative_bursts")
    await_all(start(replay_feed(spark, data_dir, "review_feed", folder), folder))
    return read(spark, folder)
