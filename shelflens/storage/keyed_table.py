"""Merge-on-read upserts and deletes on plain Parquet, for incrementally updated tables.

Each batch writes a delta of changed rows, and readers resolve each key to its latest version. Small deltas
are merged together, and the table is compacted into a new snapshot once they are large relative to the base.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.operators.skew import skew_join
from shelflens.sources.tables import as_schema
from shelflens.storage.batch_log import VERSION, BatchLog

_DELETED = "_deleted"
_KEY = "_key"
_NEWEST = "_newest"


class KeyedTable:
    """A view of a table as of the time it was opened, plus any commits made through this instance.

    A key may have multiple rows, and null is a valid key. Versions must increase.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        max_folders: int = 16,
    ):
        self.schema = as_schema(schema)
        self.key = list(key)
        self.max_folders = max_folders
        self._batches = BatchLog(
            spark, path, StructType(list(self.schema)).add(_DELETED, "boolean")
        )

    @property
    def version(self) -> int | None:
        """The version of the last committed batch, or None before the first commit."""
        return self._batches.version

    @property
    def next_version(self) -> int:
        """The next available version, starting at 0."""
        return self._batches.next_version

    def read(self) -> DataFrame:
        """Return the current rows."""
        live_batches = self._batches.live
        stored_df = self._batches.read()
        if len(live_batches) <= 1:
            return self._current(stored_df.withColumn(_NEWEST, F.col(VERSION)))
        # The oldest batch is usually the largest and supersedes nothing, so exclude it from the aggregation.
        join_key = F.struct(*self.key).alias(_KEY)
        latest_versions = (
            self._batches.read(live_batches[1:])
            .groupBy(join_key)
            .agg(F.max(VERSION).alias(_NEWEST))
        )
        return self._current(
            skew_join(stored_df.select("*", join_key), latest_versions, [_KEY], "left")
        )

    def rows_for(self, keys: DataFrame, among: Column | str = "true") -> DataFrame:
        """Return the current rows matching ``keys``, which holds distinct values of some or all key columns.

        Versions are resolved only for matching rows, so prefer this for looking up the keys in a batch. Stored
        rows that fail the ``among`` predicate are treated as if they had never been written.
        """
        matched_df = (
            self._batches.read().filter(among).join(keys, keys.columns, "left_semi")
        )
        return self._current(
            matched_df.withColumn(
                _NEWEST, F.max(VERSION).over(Window.partitionBy(*self.key))
            )
        )

    def overwrite(self, version: int, df: DataFrame) -> None:
        """Overwrite the whole table, unless this version has already been committed."""
        if not self._batches.has(version):
            self._snapshot(version, df)

    def upsert(self, version: int, df: DataFrame, delete_where: str = "false") -> None:
        """Upsert one batch, unless this version has already been committed.

        Rows in ``df`` replace all stored rows with the same key. Rows matching the SQL predicate ``delete_where``
        are tombstones: they delete their key's stored rows and are not returned by reads.
        """
        self._batches.append(version, df.withColumn(_DELETED, F.expr(delete_where)))
        if len(self._batches.live) <= self.max_folders:
            return
        base, *deltas = self._batches.live
        if base.is_snapshot and 2 * self._batches.size(deltas) < self._batches.size(
            [base]
        ):
            self._batches.fold(max(1, self.max_folders // 2))
        else:
            self.compact()

    def compact(self) -> None:
        """Compact all live batches into one snapshot containing only the current rows."""
        if len(self._batches.live) > 1:
            self._snapshot(self.version, self.read())

    def superseded_paths(self) -> list[str]:
        """Return the paths a retention job may delete once all reads predating the last snapshot have finished."""
        return self._batches.superseded_paths()

    def _snapshot(self, version: int, df: DataFrame) -> None:
        self._batches.snapshot(version, df.withColumn(_DELETED, F.lit(False)))

    def _current(self, df: DataFrame) -> DataFrame:
        return df.filter(
            f"coalesce({VERSION} = {_NEWEST}, true) AND NOT {_DELETED}"
        ).selectExpr(*self.schema.names)
