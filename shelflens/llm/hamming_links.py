"""Link fingerprints within a small Hamming distance, without an all-pairs comparison.

If the bits are split into ``radius + 1`` blocks, two such fingerprints match in at least one block. Each fingerprint
is therefore assigned to one bucket per block, and oversized buckets are split again on the remaining free bits.
Buckets are hash-partitioned into shards of bounded size, each with a BK-tree, and every shard probes the trees of
its own bucket.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.arrays import array_literal
from shelflens.llm.batches import (
    to_list_array,
    bounded_slices,
    flatten_lists,
    lengths_to_offsets,
)
from shelflens.llm.bk_tree import BkForest
from shelflens.operators.skew import is_small, skew_join
from shelflens.storage.folders import materialize

SHARD_SIZE = 256

_SHARDS_PER_BUCKET = 4
_BUCKET_KEY = ["free_bits", "shared_bits"]
_ALL_BITS = -1
_MAX_PAIRS_PER_BATCH = 2_000_000


def _remaining_bit_masks(free_bits: int, n_blocks: int) -> list[int]:
    """Return, per block, a mask of the free bits outside that block, or an empty list if there are too few bits."""
    positions = [bit for bit in range(64) if free_bits >> bit & 1]
    if len(positions) < n_blocks:
        return []
    remaining = (
        set(positions) - set(positions[block::n_blocks]) for block in range(n_blocks)
    )
    return [
        sum(-(2**63) if bit == 63 else 2**bit for bit in bits) for bits in remaining
    ]


def _iter_bucket_levels(
    fingerprints: DataFrame, radius: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield, per level, the members and ``size`` of the non-singleton buckets that are not split further."""
    members, masks = fingerprints.withColumn(
        "free_bits", F.lit(_ALL_BITS).cast("long")
    ), [_ALL_BITS]
    while masks:
        submasks = array_literal(
            [_remaining_bit_masks(free_bits, radius + 1) for free_bits in masks],
            "array<bigint>",
        )
        row_submasks = F.get(
            submasks,
            F.array_position(array_literal(masks, "bigint"), F.col("free_bits")) - 1,
        )
        members = members.select(
            "fingerprint", F.explode(row_submasks).alias("free_bits")
        )
        members = members.withColumn("shared_bits", F.expr("fingerprint & ~free_bits"))
        sizes = materialize(
            members.groupBy(*_BUCKET_KEY)
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        needs_split = (F.col("size") > max_size) & (F.bit_count("free_bits") > radius)
        masks = [
            row.free_bits
            for row in sizes.filter(needs_split)
            .select("free_bits")
            .distinct()
            .collect()
        ]
        members_with_size = skew_join(members, sizes, _BUCKET_KEY)
        members_with_size = (
            materialize(members_with_size) if masks else members_with_size
        )
        yield members_with_size.filter(~needs_split)
        members = members_with_size.filter(needs_split)


def _build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for shards in batches:
        forest = BkForest.grow(*flatten_lists(shards))
        shape = [
            to_list_array(lengths_to_offsets(forest.sizes), values)
            for values in (forest.parents, forest.edges)
        ]
        yield pa.StructArray.from_arrays(shape, ["parents", "edges"])


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return one row per bucket and ``shard``, with its ``fingerprints`` and their BK-tree structure."""
    members = reduce(
        DataFrame.unionByName,
        _iter_bucket_levels(fingerprints, radius, _SHARDS_PER_BUCKET * shard_size),
    )
    shard = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / shard_size)).alias(
        "shard"
    )
    shards = members.groupBy(*_BUCKET_KEY, shard).agg(
        F.collect_set("fingerprint").alias("fingerprints")
    )
    shape = F.arrow_udf(
        _build_trees, "struct<parents: array<int>, edges: array<tinyint>>"
    )("fingerprints")
    return shards.withColumn("shape", shape).select(*shards.columns, "shape.*")


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the pairs to edges from each fingerprint to the minimum of its connected component."""
    nodes, edges = np.unique(np.concatenate((left, right)), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"high": nodes[is_child], "low": nodes[roots[is_child]]})


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``high``, ``low``) that transitively connect distinct ``fingerprint`` values within ``radius``.

    The trees are broadcast if their materialized size is within the broadcast threshold. Otherwise a shuffle join
    sends each tree only to the few shards of its bucket, so the trees are never collected on one machine.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63 bits")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_counts = (
                flatten_lists(batch["probes"])[0]
                * flatten_lists(batch["fingerprints"])[0]
            )
            for chunk in (
                batch[rows]
                for rows in bounded_slices(pair_counts, _MAX_PAIRS_PER_BATCH)
            ):
                shape = (flatten_lists(chunk[name])[1] for name in ("parents", "edges"))
                forest, (counts, probes) = BkForest(
                    *flatten_lists(chunk["fingerprints"]), *shape
                ), flatten_lists(chunk["probes"])
                yield _spanning_edges(
                    *forest.search(
                        np.repeat(np.arange(len(chunk)), counts), probes, radius
                    )
                )

    trees = materialize(_build_shard_trees(fingerprints, radius, shard_size))
    probes = trees.selectExpr(
        *_BUCKET_KEY, "shard AS probing_shard", "fingerprints AS probes"
    )
    shard_pairs = probes.join(
        F.broadcast(trees) if is_small(trees) else trees, _BUCKET_KEY
    ).filter("shard <= probing_shard")
    return shard_pairs.select("probes", "fingerprints", "parents", "edges").mapInArrow(
        search_trees, "high long, low long"
    )
