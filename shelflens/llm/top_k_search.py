"""Exact top-k maximum inner product search for a set of queries against all vectors.

Vectors are partitioned into shards and queries into blocks; each task searches one shard's ball tree for one
block. Shards are processed in waves that grow by a factor of eight. After each wave, every query's kth match becomes
its threshold for the remaining shards, which use it to prune from the root down and return only better matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelflens import settings
from shelflens.llm.ball_tree import NO_SCORE, BallTree, TopKMatches, outranks
from shelflens.llm.batches import flatten_lists
from shelflens.operators.ranking import top_per_group
from shelflens.sources.tables import empty_table
from shelflens.storage.folders import materialize

SHARD_ROWS = 16_384
BLOCK_ROWS = 8_192
LEAF_SIZE = 128

_WAVE_GROWTH = 8
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embedding: Column | str, scale: float) -> Column:
    """Quantise each component x to floor(scale * x). Null and non-finite components become null."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    if not isinstance(
        df.select("embedding").schema[0].dataType.elementType, IntegralType
    ):
        raise TypeError(
            "scores are exact only for whole numbers; pass the vectors through quantised()"
        )
    typed = df.selectExpr(
        f"bigint({id_column}) AS {id_column}",
        "cast(embedding AS array<bigint>) AS embedding",
    )
    return typed.filter(F.isnotnull(id_column) & F.forall("embedding", F.isnotnull))


def _to_padded_matrices(*tables: pa.Table) -> Iterator[np.ndarray]:
    """Yield one matrix per table with a row per vector, zero-padded to the longest vector across all tables."""
    vectors = [flatten_lists(table["embedding"].combine_chunks()) for table in tables]
    width = max(lengths.max() for lengths, _ in vectors)
    for lengths, values in vectors:
        matrix = np.zeros((len(lengths), width), dtype=np.int64)
        matrix[np.arange(width) < lengths[:, None]] = values
        yield matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, skip_own: bool, leaf_size: int
) -> pa.Table:
    """Return up to ``k`` matches per query in the block, keeping only those that outrank the query's threshold."""
    if not len(shard) or not len(block):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, dtype=np.int64))
        )
    vectors, queries = _to_padded_matrices(shard, block)
    query_ids = block["query_id"].to_numpy()
    floor_scores, floor_ids = (
        block[name].fill_null(NO_SCORE).to_numpy()
        for name in ("floor_score", "floor_id")
    )
    top_k = TopKMatches(floor_scores, floor_ids, k)
    BallTree(shard["vec_id"].to_numpy(), vectors, leaf_size).search(
        queries, top_k, query_ids if skip_own else None
    )
    is_new = outranks(
        top_k.scores, top_k.ids, floor_scores[:, None], floor_ids[:, None]
    )
    return pa.table(
        {
            "query_id": query_ids[is_new.nonzero()[0]],
            "vec_id": top_k.ids[is_new],
            "score": top_k.scores[is_new],
        }
    )


def _waves(num_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive range of shard indices for each wave."""
    start = 0
    while start < num_shards:
        stop = min(num_shards, max(1, _WAVE_GROWTH * start))
        yield start, stop - 1
        start = stop


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find the top ``k`` ``vectors`` (``vec_id``, ``embedding``) for each query (``query_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the integer ``score``. A query gets fewer than ``k`` rows
    if there are too few vectors, and the result is empty if either input is. Ties are broken by the smaller id.
    ``skip_own`` excludes self-matches, where ``vec_id`` equals ``query_id``.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores saturate at
    the 64-bit limits. Duplicate vector rows count as separate matches, while queries are deduplicated by
    ``query_id``, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    if min(k, shard_rows, block_rows, leaf_size) < 1:
        raise ValueError(
            "k and the sizes of shards, blocks and leaves must be positive"
        )
    spark = vectors.sparkSession
    group_keys = ["shard", "block"]
    # Shard by a materialized row id rather than by content, so heavily duplicated rows do not cause skew.
    vectors = materialize(
        _filter_valid_vectors(vectors, "vec_id").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    queries = materialize(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    num_shards = math.ceil(vectors.count() / shard_rows)
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    vectors = vectors.selectExpr(
        "vec_id", "embedding", f"int(pmod(xxhash64(number), {num_shards})) AS shard"
    )
    queries = queries.selectExpr(
        "*", f"int(pmod(xxhash64(query_id), {num_blocks})) AS block"
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, skip_own, leaf_size)

    def replicate_and_group(df: DataFrame, column: str, first: int, last: int):
        replicated = df.withColumn(
            column, F.explode(F.sequence(F.lit(first), F.lit(last)))
        )
        return replicated.repartition(
            settings.shuffle_partitions(spark), *group_keys
        ).groupBy(*group_keys)

    top_k = empty_table(spark, f"{_MATCH_SCHEMA}, place int")
    for first, last in _waves(num_shards):
        thresholds = top_k.filter(F.col("place") == k).selectExpr(
            "query_id", "score AS floor_score", "vec_id AS floor_id"
        )
        vector_groups = replicate_and_group(
            vectors.filter(F.col("shard").between(first, last)),
            "block",
            0,
            num_blocks - 1,
        )
        query_groups = replicate_and_group(
            queries.join(thresholds, "query_id", "left"), "shard", first, last
        )
        matches = (
            vector_groups.cogroup(query_groups)
            .applyInArrow(search, _MATCH_SCHEMA)
            .union(top_k.drop("place"))
        )
        top_k = materialize(
            top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
        )
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "score")
