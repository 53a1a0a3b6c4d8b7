"""Tests for exact top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from shelflens.llm.ball_tree import NO_SCORE, BallTree, TopKMatches
from shelflens.llm.top_k_search import quantise, top_inner_products
from tests.builders import as_frame
from tests.comparison import assert_rows
from tests.llm.corpora import with_conflicting_columns


def search(spark, vectors, queries, k, **options):
    input_dfs = (
        with_conflicting_columns(
            as_frame(spark, f"{id_col} long, embedding array<long>", rows)
        )
        for id_col, rows in (("vec_id", vectors), ("query_id", queries))
    )
    return top_inner_products(*input_dfs, k, **options)


def find_top_k_brute_force(vectors, queries, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def test_ball_tree_prunes_most_clustered_vectors_and_more_with_shared_lower_bound():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-1000, 1000, (20, 6)), 100, axis=0) + rng.integers(
        -20, 20, (2000, 6)
    )
    tree = BallTree(np.arange(2000), vectors, leaf_size=16)
    queries = vectors[::50]
    no_lower_bound = np.full(40, NO_SCORE)
    matches = TopKMatches(no_lower_bound, no_lower_bound, 5)
    num_scored = tree.search(queries, matches)
    assert np.array_equal(
        matches.ids, np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :5]
    )
    assert (
        tree.search(queries, TopKMatches(matches.scores[:, 0], no_lower_bound, 5))
        < num_scored
        < 0.25 * 40 * 2000
    )


def test_matches_brute_force_with_ties_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = [(i - 30, rng.integers(-2, 3, 3).tolist()) for i in range(200)]
    vectors += [(i, [2, 2, 2]) for i in range(500, 600)] + [vectors[5]] * 60
    queries = vectors[:300:7]
    result = search(
        spark, vectors, queries, 6, shard_rows=30, block_rows=25, leaf_size=4
    )
    assert_rows(result, find_top_k_brute_force(vectors, queries, 6))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    vectors = [
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [0, 1, 5]),
        (5, [2**30 + 1, 2**30 + 3]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9])]
    queries = [(1, [1, 2]), (3, []), (9, [2**30 + 5, 1])]
    result = search(
        spark,
        vectors + invalid_rows,
        [*queries, (1, [7, 7]), (1, [1, 2]), *invalid_rows],
        20,
    )
    assert_rows(result, find_top_k_brute_force(vectors, queries, 20))


def test_can_include_self_matches_and_clamps_overflowing_scores(spark):
    result = search(
        spark, [(1, [2**40]), (2, [-(2**40)])], [(1, [2**40])], 2, skip_own=False
    )
    assert_rows(result, [(1, 1, 1, 2**63 - 1), (1, 2, 2, 1 - 2**63)])


def test_empty_tables(spark):
    assert_rows(search(spark, [], [(1, [1])], 3), [])
    assert_rows(search(spark, [(1, [1])], [], 3), [])


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    floats_df = as_frame(
        spark,
        "vec_id long, embedding array<float>",
        [(1, [0.5, -0.01, math.nan, -math.inf, None])],
    )
    assert_rows(
        floats_df.select(quantise("embedding", 64)), [([32, -1, None, None, None],)]
    )
    with pytest.raises(TypeError, match="quantised"):
        top_inner_products(
            floats_df, floats_df.withColumnRenamed("vec_id", "query_id"), 1
        )
