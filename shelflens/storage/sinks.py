"""Idempotent file sinks. Each overwrites its output, so reruns create no duplicates, even after an interruption."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame

# Export formats expected by downstream consumers.
EXPORT_DELIMITER = "§"
EXPORT_COMPRESSION = "gzip"

EXPORT_CSV_OPTIONS = {
    "header": True,
    "sep": EXPORT_DELIMITER,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_log = logging.getLogger(__name__)


class WriteError(RuntimeError):
    """Raised when a write fails. The message includes the path and the cause."""


@contextmanager
def _report_write_outcome(path: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else error
        )
        raise WriteError(f"could not write {path}: {cause}") from error
    _log.info("wrote %s", path)


def write_delimited(
    df: DataFrame, path: str, single_file: bool = False, **options
) -> None:
    """Write CSV with a header and the export delimiter. Reading the files in name order preserves row order.

    ``single_file`` sends all rows through one task, so use it only for small results.
    """
    df = df.coalesce(1) if single_file else df
    with _report_write_outcome(path):
        df.write.options(**EXPORT_CSV_OPTIONS | options).csv(path, mode="overwrite")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    keep_other_partitions: bool = False,
    compression: str | None = EXPORT_COMPRESSION,
) -> None:
    """Write Parquet (gzip by default), using either a full overwrite or a dynamic partition overwrite.

    ``single_file`` writes through one task, so use it only for small results. Upstream stages
    still run in parallel.
    """
    df = df.repartition(1) if single_file else df
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    )
    with _report_write_outcome(path):
        writer.parquet(path, "overwrite", list(partition_by), compression)


def publish(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write gzip Parquet with the title-case column names that consumers expect, such as ``Last_Updated``."""
    write_parquet(
        df.toDF(*(name.title() for name in df.columns)), path, single_file=single_file
    )


def write_tables(df: DataFrame, folder: str, table_col: Column) -> DataFrame:
    """Route rows to the tables at ``folder/table=<name>`` and read them all back.

    The write uses a single pass and a single commit, so each row appears exactly once across the tables.
    These are intermediate tables, so they use the session's codec, which is faster than the export codec.
    """
    routed_df = df.withColumn("table", table_col)
    write_parquet(routed_df, folder, partition_by=["table"], compression=None)
    return df.sparkSession.read.schema(routed_df.schema).parquet(folder)
