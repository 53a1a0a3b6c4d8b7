"""Spark session settings for partitioning, skew handling and table storage."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.shelflens.hotKeyRows"
SMALL_INPUT_BYTES = "spark.shelflens.smallInputBytes"
LARGE_FOLDER_BYTES = "spark.shelflens.largeFolderBytes"
RETENTION_SECONDS = "spark.shelflens.retentionSeconds"
WAVE_ENTRIES = "spark.shelflens.waveEntries"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def small_input_bytes(spark: SparkSession) -> int:
    """Return the size at or below which an input skips hot key detection and may be broadcast."""
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(4 * 1024 * 1024)))


def large_folder_bytes(spark: SparkSession) -> int:
    """Return the size above which a stored batch is already efficient to read and is excluded from compaction."""
    return int(spark.conf.get(LARGE_FOLDER_BYTES, str(256 * 1024 * 1024)))


def retention_seconds(spark: SparkSession) -> int:
    """Return how long a table retains superseded folders for readers that may still be using them."""
    return int(spark.conf.get(RETENTION_SECONDS, str(6 * 60 * 60)))


def wave_entries(spark: SparkSession) -> int:
    """Return the target number of vector entries shuffled per pass of a nearest-neighbour search.

    A pass may instead shuffle as many entries as all the vectors contain.
    """
    return int(spark.conf.get(WAVE_ENTRIES, "8000000"))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
