"""Tests for substring deduplication against hand-computed results and a reference that compares words, not hashes."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from shelflens.llm import substring_dedup
from shelflens.llm.record_shuffle import BLOCK_SCHEMA, RecordShuffle
from shelflens.llm.substring_dedup import (
    remove_duplicate_passages,
    deduplicate_passages,
)
from shelflens.llm.window_hashes import (
    HASH_BASE,
    WINDOW_DTYPE,
    rolling_hashes,
    mark_duplicate_windows,
)
from tests.comparison import assert_rows
from tests.interruptions import inject_task_failures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    count_python_plan_nodes,
    with_conflicting_columns,
)

DOCS = [
    (1, "a b c d e"),
    (2, " x\ta  b\nc d y\n"),
    (3, "c d y a b c"),
    (4, "p q r p q r A b c"),
    (5, "c d e 1 c d e 2 c d e"),
    (6, "a b"),
    (7, None),
]


def deduplicate_substrings_brute_force(docs, window):
    tokenized_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in docs
    ]
    min_rank_by_window = {}
    for _, rank, words in sorted(tokenized_docs, key=lambda doc: doc[1]):
        for start in range(len(words) - window + 1):
            min_rank_by_window.setdefault(tuple(words[start : start + window]), rank)
    for doc_id, rank, words in tokenized_docs:
        duplicate_starts = (
            start
            for start in range(len(words) - window + 1)
            if min_rank_by_window[*words[start : start + window]] < rank
        )
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 2**64, 20, dtype=np.uint64)
    terms_per_window = (
        [
            int(value) * HASH_BASE**power
            for power, value in enumerate(values[start : start + 5])
        ]
        for start in range(16)
    )
    assert rolling_hashes(values, 5, HASH_BASE).tolist() == [
        sum(terms) % 2**64 for terms in terms_per_window
    ]
    assert len(rolling_hashes(values[:3], 5, HASH_BASE)) == 0


def test_identical_windows_have_one_representative():
    windows = np.zeros(1000, dtype=WINDOW_DTYPE)
    windows["rank"] = np.arange(1000) // 100
    representatives, is_duplicate = mark_duplicate_windows(windows)
    assert windows["rank"][representatives].tolist() == [0] and np.array_equal(
        is_duplicate, windows["rank"] > 0
    )


def test_finds_duplicates_across_chunks_of_a_bucket():
    chunks = [
        np.array([(77, 0, rank, 0, rank, False)], dtype=WINDOW_DTYPE)
        for rank in (5, 9, 2, 3)
    ]
    duplicates = substring_dedup._find_duplicates_in_bucket(chunks, buckets=1)
    assert [windows["start"].tolist() for windows in duplicates] == [[], [9], [5], [3]]


def test_window_shared_by_all_documents_does_not_skew_buckets():
    batch = pa.record_batch(
        {"rank": range(400), "variant": [0] * 400, "text": ["echo " * 30] * 400}
    )
    bucket_ids = substring_dedup._build_windows(batch, window=3, buckets=8)["bucket"]
    assert np.bincount(bucket_ids).max() < 1.5 * len(bucket_ids) / 8


def test_multi_stage_shuffle_routes_records_to_their_buckets(spark):
    shuffle = RecordShuffle(WINDOW_DTYPE, buckets=50, partitions=4, fan_out=4)

    def pack_records(batches):
        for batch in batches:
            records = np.zeros(len(batch), dtype=WINDOW_DTYPE)
            records["rank"], records["bucket"] = (
                batch["id"],
                batch["id"].to_numpy() % 50,
            )
            yield shuffle.pack(records)

    def collect_ranks(bucket_table: pa.Table) -> pa.Table:
        ranks = np.concatenate(
            list(shuffle.unpack(bucket_table.to_batches(), portion=7))
        )["rank"]
        return pa.table(
            {"bucket": bucket_table["bucket"][:1], "ranks": [np.sort(ranks)]}
        )

    grouped_blocks = shuffle.by_bucket(
        spark.range(3000).mapInArrow(pack_records, BLOCK_SCHEMA)
    )
    result_df = grouped_blocks.applyInArrow(
        collect_ranks, "bucket int, ranks array<long>"
    )
    assert count_python_plan_nodes(result_df) == 4
    assert_rows(
        result_df, [(bucket, list(range(bucket, 3000, 50))) for bucket in range(50)]
    )


def test_duplicate_windows_are_detected_on_original_text_and_merged_into_maximal_spans(
    spark,
):
    deduplicated_df = remove_duplicate_passages(
        create_documents_df(spark, DOCS), window=3
    )
    assert {
        row.doc_id: (row.text, row.removed_spans) for row in deduplicated_df.collect()
    } == {
        1: ("a b c d e", []),
        2: (" x\ty\n", [(1, 5)]),
        3: ("", [(0, 6)]),
        4: ("p q r p q r A b c", []),
        5: ("1 2", [(0, 3), (4, 7), (8, 11)]),
        6: ("a b", []),
        7: (None, []),
    }


def test_drops_fully_duplicated_documents_despite_task_failures(spark):
    deduplicated_df = deduplicate_passages(
        inject_task_failures(create_documents_df(spark, DOCS)), window=3
    )
    assert_rows(
        deduplicated_df, [DOCS[0], (2, " x\ty\n"), DOCS[3], (5, "1 2"), *DOCS[5:]]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_cases_across_many_buckets_match_brute_force(spark):
    rng = random.Random(0)
    long_text = generate_text(0, 100_000)
    docs = [
        (seed - 20, generate_text(seed, rng.randrange(60), 5)) for seed in range(80)
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS * 2, 50),
        *[docs[3]] * 40,
        (None, docs[9][1]),
        (None, generate_text(99, 30)),
    ]
    docs += [
        (101, long_text),
        (100, long_text[-900:]),
        (102, "echo " * 500),
        (103, "echo " * 300),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    deduplicated_df = remove_duplicate_passages(
        docs_df, window=4, bucket_text_bytes=20_000
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_substrings_brute_force(docs, 4), key=repr
    )
    assert deduplicated_df.columns == [
        *docs_df.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_documents_shorter_than_window(spark):
    assert_rows(remove_duplicate_passages(create_documents_df(spark, [])), [])
    deduplicated_df = deduplicate_passages(create_documents_df(spark, DOCS))
    assert count_python_plan_nodes(deduplicated_df) == 1
    assert_rows(deduplicated_df, DOCS)
