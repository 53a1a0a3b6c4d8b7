"""Directory utilities for the cluster's shared file system.

Intermediate data is stored under ``spark.checkpoint.dir`` so that it survives executor loss.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens import settings

_log = logging.getLogger(__name__)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list data files with their ``path``, ``length`` and ``modificationTime``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    files = list_files(spark, paths)
    return (
        files.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        or "0"
    )


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def remove_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. The caller must have created it in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Creation is atomic, so the file can serve as a commit marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_once(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], object],
    marker: str = "_FINISHED",
) -> str:
    """Call ``write`` to overwrite the directory unless its commit marker exists, and return the directory."""
    if exists(spark, f"{folder}/{marker}"):
        _log.info("keeping %s, which an earlier run has finished", folder)
    else:
        write(folder)
        touch(spark, f"{folder}/{marker}")
    return folder


def count_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not settings.is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    fs, hadoop_path = _resolve_hadoop_path(spark, tempfile.mkdtemp(prefix="shelflens-"))
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    folder = f"{shared_root(spark)}/shelflens-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a per-job path under the shared ``output_dir``, which defaults to a new scratch directory."""
    return f"{output_dir or scratch_folder(spark, 'output')}/{name}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a shared temporary directory and delete it when the context exits."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        remove_owned_path(spark, folder)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, so that it is computed only once.

    If ``folder`` is given, the data is written under it and is deleted along with it.
    """
    spark = rows.sparkSession
    path = f"{folder or scratch_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    with settings.overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed.

    By default, Spark caches even tiny shuffle partitions without coalescing, costing one task each on every scan.
    """
    with settings.overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
