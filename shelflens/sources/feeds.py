"""Batch and streaming readers for the crawl and review feeds.

Both feeds are ordered by ``received_at``, a row's first arrival time. A redelivery is an exact duplicate, including
that timestamp, so splitting by arrival time keeps duplicates together. Rows can still reach the stored feed
out of order, so merges track processed files and IDs rather than a timestamp watermark.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.numbers import isin_numbers
from shelflens.functions.times import timestamp_ntz_literal
from shelflens.operators.skew import (
    find_hot_key_hashes,
    skew_join,
    deduplicate_within_batches,
)
from shelflens.parallel import run_concurrently
from shelflens.sources.schemas import TABLES
from shelflens.sources.tables import read_table, table_path
from shelflens.storage.batch_log import BatchLog
from shelflens.storage.folders import (
    count_files,
    is_file,
    list_files,
    list_names,
    temporary_folder,
    write_once,
)
from shelflens.storage.keyed_table import KeyedTable

FEED_IDS = {"app_feed": "crawl_id", "review_feed": "review_id"}
MAX_FILES_PER_BATCH = 1000

_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@contextmanager
def unmerged_files(
    spark: SparkSession, data_dir: str, name: str, job_folder: str
) -> Iterator[DataFrame]:
    """Yield rows from the files of feed ``name`` that the job has not merged yet; the scan skips all other files.

    Files are marked as merged when the block exits without an error. One ID per new file is collected to the driver.
    """
    merged_log = BatchLog(spark, f"{job_folder}/merged_files", "file_id bigint")
    feed_files = list_files(spark, [table_path(data_dir, name)]).selectExpr(
        f"{_FILE_ID} AS file_id"
    )
    new_file_ids = [
        row.file_id
        for row in feed_files.join(merged_log.read(), "file_id", "left_anti").collect()
    ]
    yield read_table(spark, data_dir, name).filter(isin_numbers(_FILE_ID, new_file_ids))
    if new_file_ids:
        merged_log.append(
            merged_log.next_version,
            feed_files.filter(isin_numbers("file_id", new_file_ids)),
        )
        merged_log.fold()


def with_batch(feed: DataFrame, period: str = "month") -> DataFrame:
    """Add a ``batch`` column containing the arrival date truncated to ``period``."""
    return feed.withColumn("batch", F.trunc(F.to_date("received_at"), period))


def iter_batches(backlog: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per ``batch`` in chronological order.

    The backlog is written once, partitioned by batch. Filtering the feed instead would need a full scan
    per batch, because Spark does not push TIMESTAMP_NTZ predicates down to Parquet.
    """
    spark = backlog.sparkSession
    with temporary_folder(spark, "batches") as folder:
        backlog.write.parquet(folder, "overwrite", partitionBy="batch")
        for name in list_names(spark, folder):
            if name.startswith("batch="):
                yield spark.read.schema(backlog.drop("batch").schema).parquet(
                    f"{folder}/{name}"
                )


def merge_exactly_once(
    backlog: DataFrame,
    id_column: str,
    wal: BatchLog,
    table: KeyedTable,
    merge_fn: Callable[[int, DataFrame], None],
) -> None:
    """Merge rows whose ID is not yet in ``wal`` into the table, calling ``merge_fn`` for each batch.

    Each batch is committed to the write-ahead log first, then applied from there under the same version. If the
    job stops between the two steps, the next run replays the pending batch.
    """

    def apply_pending_batch() -> None:
        if wal.next_version > table.next_version:
            merge_fn(wal.version, wal.read_last())
        wal.fold()

    apply_pending_batch()
    new_rows = skew_join(
        backlog.select("batch", *wal.schema.names),
        wal.read()[[id_column]],
        [id_column],
        "left_anti",
    )
    for batch in iter_batches(new_rows.distinct()):
        wal.append(table.next_version, batch)
        apply_pending_batch()


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    thinned: bool = True,
) -> DataFrame:
    """Stream Parquet files from a folder using the declared schema of feed ``name``.

    ``thinned`` reduces duplicates on read. Disable it only if the feed is known to have no heavily redelivered rows.
    """
    stream = (
        spark.readStream.schema(TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    return deduplicate_within_batches(stream, FEED_IDS[name]) if thinned else stream


def replay_batch_size(df: DataFrame) -> int:
    """Return the files per micro-batch: at most half the input files, so a replay checkpoints partial progress."""
    return min(MAX_FILES_PER_BATCH, (count_files(df) + 1) // 2) or 1


def _split_by_arrival(feed: DataFrame, folder: str) -> None:
    """Write the earlier arrivals before the later ones, since a file stream processes older files first."""
    min_time, max_time = feed.agg(F.min("received_at"), F.max("received_at")).first()
    is_early = F.col("received_at") <= timestamp_ntz_literal(
        min_time + (max_time - min_time) / 2 if min_time else datetime.max
    )
    feed.filter(is_early).write.parquet(folder, "overwrite")
    feed.filter(~is_early).write.parquet(folder, "append")


def replay_feed(
    spark: SparkSession, data_dir: str, name: str, job_folder: str
) -> DataFrame:
    """Replay a stored feed as a stream of several micro-batches.

    A folder is streamed in place, so later runs pick up newly added files. A single file is first
    split by arrival time into files under ``job_folder``, which are reused on restart. If any row
    is heavily redelivered, duplicates are reduced on read.
    """
    feed = read_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    if is_file(spark, folder):
        folder = write_once(
            spark,
            f"{job_folder}/inbox/{name}",
            lambda path: _split_by_arrival(feed, path),
        )
    files_per_batch = replay_batch_size(spark.read.schema(feed.schema).parquet(folder))
    return read_feed_stream(
        spark,
        folder,
        name,
        files_per_batch,
        thinned=bool(find_hot_key_hashes(feed, [FEED_IDS[name]])),
    )


def replay_feeds(
    spark: SparkSession, data_dir: str, job_folder: str
) -> list[DataFrame]:
    """Prepare the replay streams for the crawl and review feeds concurrently."""
    return run_concurrently(
        spark,
        *(partial(replay_feed, spark, data_dir, name, job_folder) for name in FEED_IDS),
    )
