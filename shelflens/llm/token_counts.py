"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of changes is written to a journal as signed entries: positive for a new count, negative for a replaced
or deleted one. The entries are then aggregated into the totals. The journal write is the commit point, so if a job
stops between the two writes, the totals are recovered from the journal.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.llm.batches import map_texts
from shelflens.llm.encoders import Encoder, broadcast_encoder
from shelflens.storage.batch_log import BatchLog
from shelflens.storage.folders import materialize, temporary_folder

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_ENTRY_COLUMNS = ("doc_id", *GROUP_COLUMNS)
_MAX_TOTALS_FOLDERS = 16


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, Encoder]) -> DataFrame:
    """Build change records that upsert each document's token count for each tokenizer version.

    Requires ``source`` and ``lang`` columns. Texts are counted in full, and a null text has zero tokens.
    """
    versions = list(tokenizers)
    encoders = [
        broadcast_encoder(docs.sparkSession, enc) for enc in tokenizers.values()
    ]

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = zip(
            *(
                encoder.value.encode(texts).value_lengths().to_pylist()
                for encoder in encoders
            )
        )
        return pa.array(list(counts), pa.list_(pa.int64()))

    doc_counts = docs.select(
        "doc_id",
        "source",
        "lang",
        map_texts(count_batch_tokens, "array<bigint>", "text").alias("counts"),
    )
    exploded_counts = F.explode_outer(
        F.map_from_arrays(F.lit(versions), "counts")
    ).alias("tokenizer", "n_tokens")
    return doc_counts.select(
        "doc_id", "source", "lang", exploded_counts, F.lit(False).alias("deleted")
    )


def build_deletions(docs: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Build change records that delete the documents' counts for these tokenizer versions. Requires only ``doc_id``."""
    delete_keys = docs.select(
        "doc_id", F.explode(F.lit(list(versions))).alias("tokenizer")
    )
    null_columns = ("string(null) AS source", "string(null) AS lang")
    return delete_keys.selectExpr(
        "doc_id",
        *null_columns,
        "tokenizer",
        "bigint(null) AS n_tokens",
        "true AS deleted",
    )


def _sum_deltas(entries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum signed entries by group, dropping groups that net to zero."""
    sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    return entries.groupBy(*by).agg(*sums).filter("n_documents <> 0 OR n_tokens <> 0")


def _cast_changes(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "bigint(doc_id) AS doc_id",
        *(f"string({name}) AS {name}" for name in GROUP_COLUMNS),
        "coalesce(bigint(n_tokens), 0) AS n_tokens",
        "coalesce(deleted, false) AS deleted",
    )


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep one change per document and tokenizer. Changes with a null id are all kept."""
    max_change = F.max(F.struct("deleted", "n_tokens", "source", "lang")).alias(
        "winner"
    )
    deduplicated = (
        changes.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "tokenizer")
        .agg(max_change)
    )
    return deduplicated.select("doc_id", "tokenizer", "winner.*").unionByName(
        changes.filter("doc_id IS NULL")
    )


class TokenRollup:
    """Token totals and their journal, stored in one directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = BatchLog(
            spark, f"{path}/journal", f"doc_id long, {_TOTALS_SCHEMA}"
        )
        self._totals = BatchLog(spark, f"{path}/totals", _TOTALS_SCHEMA)

    @property
    def next_batch(self) -> int:
        """The next expected batch id. Ids start at 0, as in Structured Streaming."""
        return self._journal.next_version

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch exactly once. Replaying a batch id is a no-op, and skipping one raises an error.

        Each change is keyed by ``doc_id`` and ``tokenizer``, and either sets ``deleted`` or upserts ``source``,
        ``lang`` and ``n_tokens``. Other columns are ignored. This method can be passed to ``foreachBatch``.

        If a batch has several changes for a key, a deletion takes precedence, then the highest count, so duplicate
        rows count once. Deleting an unknown document is a no-op. A null source, language or tokenizer forms its own
        group, and a null count is 0. Rows with a null id are all counted and can never be updated or deleted.
        Empty batches are allowed.
        """
        if batch_id > self.next_batch:
            raise ValueError(
                f"batch {batch_id} cannot be applied before batch {self.next_batch}"
            )
        self._catch_up()
        if batch_id == self.next_batch:
            with temporary_folder(changes.sparkSession, "changes") as temp_dir:
                self._journal.append(
                    batch_id,
                    self._signed_entries(materialize(_cast_changes(changes), temp_dir)),
                )
            self._catch_up()
            self._journal.fold()

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group, as of the last committed batch."""
        stored = self._totals.read()
        is_stale = self._totals.version != self._journal.version
        return _sum_deltas(
            (
                stored.unionByName(self._last_deltas(), allowMissingColumns=True)
                if is_stale
                else stored
            ),
            GROUP_COLUMNS,
        )

    def compact(self) -> None:
        """Rewrite the journal without the entries that cancel out. Useful after many updates."""
        self._catch_up()
        if len(self._journal.live) > 1:
            self._journal.snapshot(
                self._journal.version, _sum_deltas(self._journal.read(), _ENTRY_COLUMNS)
            )

    def _signed_entries(self, changes: DataFrame) -> DataFrame:
        """Build signed entries, sorted by id so that batches of new or nearby ids can skip most of the journal."""
        min_id, max_id = changes.agg(F.min("doc_id"), F.max("doc_id")).first()
        changes = _deduplicate_changes(changes)
        changed_keys = changes.selectExpr(
            "doc_id AS changed_id", "tokenizer AS changed_tokenizer"
        )
        replaced = (
            self._journal.read()
            .filter(F.col("doc_id").between(min_id, max_id))
            .join(
                changed_keys,
                F.expr("doc_id = changed_id AND tokenizer <=> changed_tokenizer"),
                "left_semi",
            )
        )
        retractions = replaced.selectExpr(
            *_ENTRY_COLUMNS, "-n_documents AS n_documents", "-n_tokens AS n_tokens"
        )
        additions = changes.filter("NOT deleted").selectExpr(
            *_ENTRY_COLUMNS, "1L AS n_documents", "n_tokens"
        )
        return _sum_deltas(
            additions.unionByName(retractions), _ENTRY_COLUMNS
        ).sortWithinPartitions("doc_id")

    def _last_deltas(self) -> DataFrame:
        return _sum_deltas(self._journal.read_last(), GROUP_COLUMNS)

    def _catch_up(self) -> None:
        if self._totals.version != self._journal.version:
            self._totals.append(self._journal.version, self._last_deltas())
        if len(self._totals.live) > _MAX_TOTALS_FOLDERS:
            self._totals.snapshot(self._totals.version, self.totals())
