"""Tests for SimHash near-duplicate detection and its BK-trees against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from shelflens.llm.bk_tree import BkForest
from shelflens.llm.hamming_links import build_hamming_edges
from shelflens.llm.queries import near_duplicate_groups
from shelflens.llm.simhash import drop_near_duplicates, mark_near_duplicates
from tests.builders import as_frame
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_hamming_distance(radius, fingerprints):
    edges = (
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if hamming_distance(left, right) <= radius
    )
    return find_connected_components(fingerprints, edges)


def find_near_duplicates_brute_force(docs):
    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in docs]
    components = cluster_by_hamming_distance(
        3, {fingerprint for _, fingerprint in doc_fingerprints}
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if components[other_fingerprint] == components[fingerprint]
            and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_clustered_fingerprints(num_clusters, cluster_size, bit_flip_limit):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(num_clusters)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(bit_flip_limit)))
        for _ in range(num_clusters * cluster_size)
    )
    return sorted(
        {
            to_signed_int64(centre ^ mask)
            for centre, mask in zip(centres * cluster_size, masks)
        }
    )


def test_bk_tree_edges_store_distance_to_parent():
    forest = BkForest.grow(np.array([4, 1]), np.array([0b000, 0b011, 0b001, 0b110, -1]))
    assert forest.parents.tolist() == [-1, 0, 0, 1, -1]
    assert forest.edges.tolist() == [-1, 2, 1, 2, -1]


@pytest.mark.parametrize("radius", [0, 3, 40])
def test_search_returns_all_neighbours_within_radius_in_queried_tree(radius):
    fingerprints = np.array(generate_clustered_fingerprints(4, 60, 7))
    forest = BkForest.grow(np.array([50, len(fingerprints) - 50]), fingerprints)
    actual = zip(
        *forest.search(np.ones(len(fingerprints), dtype=int), fingerprints, radius)
    )
    fingerprint_list = fingerprints.tolist()
    expected = [
        (probe, candidate)
        for probe in fingerprint_list
        for candidate in fingerprint_list[50:]
        if hamming_distance(probe, candidate) <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("radius, huge", [(3, False), (2, True)])
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, request, radius, huge
):
    if huge:
        request.getfixturevalue("like_a_cluster")
    fingerprints = generate_clustered_fingerprints(3, 150, 8)
    edges_df = build_hamming_edges(
        as_frame(
            spark, "fingerprint long", [(fingerprint,) for fingerprint in fingerprints]
        ),
        radius,
        shard_size=5,
    )
    assert (
        "BroadcastHashJoin" in edges_df._jdf.queryExecution().executedPlan().toString()
    ) != huge
    assert find_connected_components(
        fingerprints, collect_rows(edges_df)
    ) == cluster_by_hamming_distance(radius, fingerprints)


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_cases_and_heavily_duplicated_documents_match_brute_force(spark):
    base_text = generate_text(0, 300)
    docs = [
        (doc_id, f"{base_text} {generate_text(doc_id, doc_id % 9)}")
        for doc_id in range(100, 160)
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS),
        *[(4, "two\twords")] * 40,
        (None, base_text.upper()),
        (None, "no id at all"),
    ]
    docs += [
        (3, "another text under a taken id"),
        (200, f"{base_text} {generate_text(1, 100_000)}"),
    ]
    marked_df = mark_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, docs))
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in find_near_duplicates_brute_force(docs)
    ]
    assert_rows(marked_df.select("doc_id", "fingerprint", "component_id"), expected)
    assert_conflicting_columns_preserved(marked_df)


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    first_text = generate_text(1, 500)
    second_text = generate_text(2, 500)
    docs = [
        (5, first_text),
        (2, f"{first_text} more"),
        (2, f"{first_text} more"),
        (None, first_text),
        (5, second_text),
        (7, None),
        (8, " "),
    ]
    assert_rows(
        drop_near_duplicates(create_documents_df(spark, docs)),
        [(2, f"{first_text} more"), (5, second_text), (7, None)],
    )


def test_handles_empty_input(spark):
    assert_rows(mark_near_duplicates(create_documents_df(spark, [])), [])


def test_full_corpus_matches_brute_force(spark, corpus_dir):
    reference_rows = find_near_duplicates_brute_force(
        read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows
    ]
    assert_rows(near_duplicate_groups(spark, corpus_dir), expected)
