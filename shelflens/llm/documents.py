"""Read documents and assign join keys so that operator results can be joined back to them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.names import all_columns, unused_name
from shelflens.operators.skew import skew_join
from shelflens.sources.tables import table_path
from shelflens.storage.folders import materialize

DOCUMENT_KEY = ("rank", "variant")
NULL_ID_RANK = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document hashes to ``fold`` of ``num_folds`` deterministic folds. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


class KeyedDocuments:
    """Documents with a non-null :data:`DOCUMENT_KEY` that identifies exactly one text.

    ``rank`` is the id, or :data:`NULL_ID_RANK` if the id is null. ``variant`` is a hash of the text for rows that
    share a rank, and 0 otherwise. When ranks are unique it is constant, so it adds no shuffle cost.
    """

    def __init__(self, docs: DataFrame):
        self._columns = all_columns(docs)
        self._key = [unused_name(f"_{name}", docs) for name in DOCUMENT_KEY]
        self._found = unused_name("_found", docs)
        rank, variant = self._key
        ranked = docs.withColumn(
            rank, F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))
        )
        self._ranks = ranked.select(rank)
        duplicate_ranks = (
            self._ranks.groupBy(rank)
            .agg((F.count("*") > 1).alias(variant))
            .filter(variant)
        )
        self._has_shared_ranks = duplicate_ranks.count() > 0
        if self._has_shared_ranks:
            flagged = skew_join(
                ranked,
                materialize(duplicate_ranks),
                [rank],
                "left",
                counted_in=self._ranks,
            )
            self._rows = flagged.withColumn(
                variant,
                F.when(F.col(variant), F.expr("xxhash64(text) | 1")).otherwise(0),
            )
        else:
            self._rows = ranked.withColumn(variant, F.lit(0).cast("long"))

    def texts(self) -> DataFrame:
        """Return one row per key with its ``text``."""
        return self._one_per_key(self._rows.select(*self._key, "text")).toDF(
            *DOCUMENT_KEY, "text"
        )

    def beside(self, results: DataFrame) -> tuple[DataFrame, Column]:
        """Left join ``results`` by key. Return the joined rows and the result struct column (null if unmatched)."""
        result_struct = F.struct(
            *(name for name in results.columns if name not in DOCUMENT_KEY)
        )
        keyed_results = results.select(*DOCUMENT_KEY, result_struct).toDF(
            *self._key, self._found
        )
        return self._joined(keyed_results, "left").select(
            *self._columns, self._found
        ), F.col(self._found)

    def without(self, keys: DataFrame, keep_repeats: bool = True) -> DataFrame:
        """Anti join against the given distinct ``keys``, and deduplicate by key if ``keep_repeats`` is false."""
        remaining = self._joined(
            keys.select(*DOCUMENT_KEY).toDF(*self._key), "left_anti"
        )
        return (remaining if keep_repeats else self._one_per_key(remaining)).select(
            *self._columns
        )

    def _joined(self, other: DataFrame, how: str) -> DataFrame:
        return skew_join(self._rows, other, self._key, how, counted_in=self._ranks)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        if not self._has_shared_ranks:
            return df
        has_unique_rank = F.col(self._key[1]) == 0
        return df.filter(has_unique_rank).union(
            df.filter(~has_unique_rank).dropDuplicates(self._key)
        )
