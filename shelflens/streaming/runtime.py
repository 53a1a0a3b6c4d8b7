"""Shared helpers for starting and monitoring Structured Streaming queries."""

import logging
from collections.abc import Callable
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelflens import settings
from shelflens.storage.folders import exists, materialize
from shelflens.storage.sinks import EXPORT_COMPRESSION

# State store defaults, applied only where the session has no explicit value.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_START_LOCK = Lock()

_log = logging.getLogger(__name__)


def deduplicate_review_stream(reviews: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``review_id`` and ``columns`` from the first occurrence of each review. Only IDs are kept in state."""
    return reviews.select("review_id", *columns).dropDuplicates(["review_id"])


def _missing_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if settings.is_local_mode(spark):
        # State partitions are never coalesced, and the default of 200 state stores would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def _start(
    stream: DataFrame,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query with a processing-time trigger, or with ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session config on start, so the overrides can be reverted immediately.
    with _START_LOCK, settings.overridden(
        stream.sparkSession, _missing_settings(stream.sparkSession)
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def append_to_parquet(
    stream: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None,
    *partition_by: str
) -> StreamingQuery:
    """Append the stream to a gzip Parquet table. The sink's metadata log hides files from uncommitted batches."""
    writer = stream.writeStream.format("parquet").options(
        path=path, compression=EXPORT_COMPRESSION
    )
    return _start(
        stream, writer.partitionBy(list(partition_by)), checkpoint_dir, trigger_interval
    )


def apply_updates(
    stream: DataFrame,
    batch_handler: Callable[[int, DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with the ID and the new or updated rows of each micro-batch.

    The first batch after a restart may be a replay that ``batch_handler`` skips. It is materialized anyway,
    because the query's state is only committed when the batch is computed.
    """
    may_be_replay = exists(stream.sparkSession, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay:
            batch_df, may_be_replay = materialize(batch_df), False
        batch_handler(batch_id, batch_df)

    return _start(
        stream,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_dir,
        trigger_interval,
    )


def _log_progress(query: StreamingQuery, last_logged_id: int) -> int:
    """Log non-empty batches after ``last_logged_id`` and return the ID of the last batch logged."""
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and progress.numInputRows:
            _log.info(
                "%s batch %d: %d rows, %d ms",
                query.id,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
            )
            last_logged_id = progress.batchId
    return last_logged_id


def await_all(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate, logging their progress. If one fails, stop them all and raise its error."""
    active_queries = dict.fromkeys(queries, -1)
    try:
        while active_queries:
            for query, last_logged_id in list(active_queries.items()):
                terminated = query.awaitTermination(timeout=1)
                if _log.isEnabledFor(logging.INFO):
                    active_queries[query] = _log_progress(query, last_logged_id)
                if terminated:
                    del active_queries[query]
    finally:
        for query in queries:
            query.stop()
