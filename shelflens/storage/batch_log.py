"""A log-structured Parquet table with atomic batch commits.

Each batch is written to its own folder and then committed by creating a marker file. Readers see only committed
folders, and a restarted job resumes from the last commit. Only one job may write to a table at a time.
"""

import logging
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflens import settings
from shelflens.sources.tables import as_schema, empty_table
from shelflens.storage.folders import (
    list_names,
    remove_owned_path,
    folder_size_bytes,
    touch,
)

VERSION = "_version"

_COMMITS = "_commits"
_SNAPSHOT_LEVEL = 99

_log = logging.getLogger(__name__)


class Commit(NamedTuple):
    """A committed folder. Level 0 is a single batch; higher levels supersede lower ones that are not ``large``."""

    version: int
    level: int
    large: bool = False

    def __str__(self) -> str:
        return f"{self.version:020d}-{self.level:02d}"

    @property
    def marker(self) -> str:
        return f"{_COMMITS}/{self}{'-large' if self.large else ''}"

    @property
    def is_snapshot(self) -> bool:
        return self.level == _SNAPSHOT_LEVEL

    def replaces(self, earlier: "Commit") -> bool:
        return self.is_snapshot or (earlier.level < self.level and not earlier.large)


class BatchLog:
    """A view of the batches committed before the table was opened, plus those committed by this instance.

    ``live`` lists the active commits, oldest first. Versions must increase. Each commit is partitioned
    by the ``partition_by`` columns, so filters on them benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)
        self.live: list[Commit] = []
        self._partition_by = list(partition_by)
        self._superseded_at: dict[Commit, float] = {}
        self._written: set[Commit] = set()
        for marker_name in list_names(spark, f"{path}/{_COMMITS}"):
            version, level, *large_suffix = marker_name.split("-")
            self._note(Commit(int(version), int(level), bool(large_suffix)))

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if nothing has been committed."""
        return self.live[-1].version if self.live else None

    @property
    def next_version(self) -> int:
        """The next available version, starting at 0."""
        return self.live[-1].version + 1 if self.live else 0

    def has(self, version: int) -> bool:
        """Return whether the batch with this version has already been committed."""
        return self.version is not None and version <= self.version

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits (all live commits by default), including each row's batch :data:`VERSION`."""
        commits = self.live if commits is None else commits
        schema = StructType(list(self.schema)).add(VERSION, "long")
        if not commits:
            return empty_table(self.spark, schema)
        # Without this option, Spark's partition discovery rejects partitions under multiple root folders.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(f"{self.path}/{commit}" for commit in commits))

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        return self.read(self.live[-1:]).filter(f"{VERSION} = {self.next_version - 1}")

    def size(self, commits: Sequence[Commit]) -> int:
        """Return the total size of the commits in bytes."""
        return sum(
            folder_size_bytes(self.spark, f"{self.path}/{commit}") for commit in commits
        )

    def append(self, version: int, df: DataFrame) -> None:
        """Append a batch idempotently, skipping it if this version is already committed."""
        if not self.has(version):
            self._commit(Commit(version, 0), self._stamped(df, version))

    def snapshot(self, version: int, df: DataFrame) -> None:
        """Replace all batches up to this version with ``df``, unless this snapshot or a later commit exists."""
        commit = Commit(version, _SNAPSHOT_LEVEL)
        if not self.live or self.live[-1] < commit:
            self._commit(commit, self._stamped(df, version))

    def fold(self, max_folders: int = 16) -> None:
        """Compact any level with more than ``max_folders`` small folders, keeping reads fast in long-running jobs.

        Write amplification is at most logarithmic in the number of batches, and a row is no longer rewritten once
        its folder is large.
        """
        for level in range(_SNAPSHOT_LEVEL - 1):
            if (
                sum(commit.level == level and not commit.large for commit in self.live)
                > max_folders
            ):
                compacted = Commit(self.version, level + 1)
                self._commit(
                    compacted, self.read(list(filter(compacted.replaces, self.live)))
                )

    def superseded_paths(self) -> list[str]:
        """Return the superseded markers and folders that a retention job may delete once no readers use them.

        Those written by this instance are deleted automatically on the first commit after the retention period.
        """
        return [
            f"{self.path}/{subpath}"
            for commit in self._superseded_at
            for subpath in (commit.marker, commit)
        ]

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(*self.schema.names, f"{version}L AS {VERSION}")

    def _commit(self, commit: Commit, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{commit}", "overwrite", self._partition_by)
        commit = commit._replace(
            large=self.size([commit]) > settings.large_folder_bytes(self.spark)
        )
        touch(self.spark, f"{self.path}/{commit.marker}")
        self._written.add(commit)
        self._note(commit)
        _log.info("committed %s/%s", self.path, commit)
        self._expire()

    def _note(self, commit: Commit) -> None:
        if commit.level:
            self._superseded_at |= dict.fromkeys(
                filter(commit.replaces, self.live), time.monotonic()
            )
            self.live = [
                earlier for earlier in self.live if not commit.replaces(earlier)
            ]
        self.live.append(commit)

    def _expire(self) -> None:
        retention_cutoff = time.monotonic() - settings.retention_seconds(self.spark)
        for commit in self._written & self._superseded_at.keys():
            if self._superseded_at[commit] <= retention_cutoff:
                remove_owned_path(self.spark, f"{self.path}/{commit.marker}")
                remove_owned_path(self.spark, f"{self.path}/{commit}")
                self._written.remove(commit)
                del self._superseded_at[commit]
