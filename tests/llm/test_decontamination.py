"""Tests for benchmark decontamination against hand-computed results and a brute-force reference."""

import random
import re

import pytest

from shelflens.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.builders import as_frame
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    count_python_plan_nodes,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (1, "The quick brown fox jumps"),
    (2, "Forty-two!"),
    (10, "quick brown fox"),
    (3, None),
    (4, "?!"),
]
DOCS = [
    (1, "» So, THE quick; brown fox. Then forty two\nthings"),
    (2, "the quick brown dog"),
    (3, "quick fox, forty"),
    (4, None),
    (5, "...forty two"),
]


def create_benchmark_df(spark, items):
    return as_frame(spark, "item_id long, text string", items)


def find_contamination_brute_force(docs, items, window):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    item_ids_by_ngram = {}
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(max(1, len(item_words) - window + 1) if item_words else 0):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in docs:
        doc_words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(doc_words)):
            for stop in range(start + 1, min(start + window, len(doc_words)) + 1):
                if item_ids := item_ids_by_ngram.get(tuple(doc_words[start:stop])):
                    matched_positions.update(range(start, stop))
                    matched_item_ids |= item_ids
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


def test_merges_overlapping_windows_and_reports_all_matched_items(spark):
    marked_df = mark_contamination(
        create_documents_df(spark, DOCS),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        window=3,
    )
    actual = {
        row.doc_id: (row.n_words, row.hit_spans, row.n_hit, row.item_ids)
        for row in marked_df.collect()
    }
    assert actual == {
        1: (10, [(2, 6), (7, 9)], 6, [1, 2, 10]),
        2: (4, [(0, 3)], 3, [1]),
        3: (3, [], 0, []),
        4: (0, [], 0, []),
        5: (2, [(0, 2)], 2, [2]),
    }


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    cleaned_df = remove_contaminated_spans(
        create_documents_df(spark, DOCS),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        window=3,
    )
    assert count_python_plan_nodes(cleaned_df) == 0
    assert_rows(
        cleaned_df,
        [
            (1, "» So, Then things"),
            (2, "dog"),
            (3, "quick fox, forty"),
            (4, None),
            (5, "..."),
        ],
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = create_documents_df(
        spark, [*DOCS, (1, "clean"), (1, "clean"), (None, "forty two"), (None, "fine")]
    )
    filtered_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS), window=3
    )
    assert_rows(
        filtered_df, [DOCS[2], DOCS[3], (1, "clean"), (1, "clean"), (None, "fine")]
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_cases_with_sharded_benchmark_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(item_id, rng.randrange(2, 9), 6))
        for item_id in range(12)
    ]
    items += [(None, "w1 w1"), items[0], *enumerate(EDGE_CASE_TEXTS, 20)]
    docs = [
        (doc_id, generate_text(100 + doc_id, rng.randrange(40), 6))
        for doc_id in range(60)
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 55),
        *[docs[7]] * 40,
        (None, "w1 w1"),
        (None, None),
    ]
    docs += [(99, f"{generate_text(0, 100_000)} {items[3][1]}")]
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    marked_df = mark_contamination(
        docs_df,
        with_conflicting_columns(create_benchmark_df(spark, items)),
        window=4,
        max_broadcast=30,
    )
    assert_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        find_contamination_brute_force(docs, items, 4),
    )
    assert marked_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert_conflicting_columns_preserved(marked_df)


def test_handles_empty_inputs(spark):
    assert_rows(
        drop_contaminated(
            create_documents_df(spark, DOCS), create_benchmark_df(spark, [])
        ),
        DOCS,
    )
    assert_rows(
        mark_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ),
        [],
    )
