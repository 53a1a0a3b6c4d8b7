"""Tests for incremental token totals maintained with signed deltas, against hand-computed totals and a full recount."""

import random
from collections import Counter

import pytest

from shelflens.llm import token_counts
from shelflens.llm.byte_bpe import ByteBpe
from shelflens.llm.token_counts import TokenRollup, count_tokens, build_deletions
from tests.builders import as_frame
from tests.comparison import assert_rows
from tests.interruptions import stopped_at_commit
from tests.llm.corpora import count_python_plan_nodes, with_conflicting_columns

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
FIRST_BATCH = [
    (1, "web", "en", "v1", 10, False),
    (2, "web", "en", "v1", 5, False),
    (3, "book", "de", "v1", 7, False),
]
SECOND_BATCH = [
    (1, "web", "fr", "v1", 12, False),
    (3, None, None, "v1", None, True),
    (2, "web", "en", "v2", 4, False),
]
TOTALS_AFTER_FIRST_BATCH = [("web", "en", "v1", 2, 15), ("book", "de", "v1", 1, 7)]
TOTALS_AFTER_BOTH_BATCHES = [
    ("web", "en", "v1", 1, 5),
    ("web", "fr", "v1", 1, 12),
    ("web", "en", "v2", 1, 4),
]


def create_changes_df(spark, rows):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long, deleted boolean"
    return as_frame(spark, schema, rows)


def test_counts_full_texts_per_tokenizer_version_and_applies_deletions(spark, tmp_path):
    rows = [
        (1, "web", "en", "aaaa"),
        (2, "web", "en", None),
        (3, "web", "en", ""),
        (4, None, None, "aa " * 200_000),
    ]
    docs = with_conflicting_columns(
        as_frame(spark, "doc_id long, source string, lang string, text string", rows)
    )
    counts_df = count_tokens(
        docs,
        {
            "v1": ByteBpe(SINGLE_BYTE_VOCAB),
            "v2": ByteBpe(SINGLE_BYTE_VOCAB | {b"aa": 256}),
        },
    )
    assert count_python_plan_nodes(counts_df) == 1
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.apply(counts_df, 0)
    rollup.apply(build_deletions(docs.filter("doc_id < 3"), ["v1"]), 1)
    null_source_totals = [
        (None, None, "v1", 1, 600_000),
        (None, None, "v2", 1, 400_000),
    ]
    assert_rows(
        rollup.totals(),
        [("web", "en", "v1", 1, 0), ("web", "en", "v2", 3, 2), *null_source_totals],
    )


def test_apply_is_idempotent_and_rejects_batch_id_gaps(spark, tmp_path):
    for batch_id, rows in [
        (0, FIRST_BATCH),
        (1, SECOND_BATCH),
        (0, FIRST_BATCH),
        (1, SECOND_BATCH),
    ]:
        TokenRollup(spark, str(tmp_path)).apply(
            create_changes_df(spark, rows), batch_id
        )
    with pytest.raises(ValueError, match="before batch 2"):
        TokenRollup(spark, str(tmp_path)).apply(
            create_changes_df(spark, FIRST_BATCH), 3
        )
    assert_rows(TokenRollup(spark, str(tmp_path)).totals(), TOTALS_AFTER_BOTH_BATCHES)


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_batch_is_atomic(spark, tmp_path, commit):
    TokenRollup(spark, str(tmp_path)).apply(create_changes_df(spark, FIRST_BATCH), 0)
    with stopped_at_commit(commit):
        TokenRollup(spark, str(tmp_path)).apply(
            create_changes_df(spark, SECOND_BATCH), 1
        )
    rollup = TokenRollup(spark, str(tmp_path))
    assert_rows(
        rollup.totals(),
        TOTALS_AFTER_FIRST_BATCH if commit == 1 else TOTALS_AFTER_BOTH_BATCHES,
    )
    rollup.apply(create_changes_df(spark, SECOND_BATCH), 1)
    assert_rows(TokenRollup(spark, str(tmp_path)).totals(), TOTALS_AFTER_BOTH_BATCHES)


def test_handles_edge_case_changes_and_empty_batches(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    assert_rows(rollup.totals(), [])
    rollup.apply(create_changes_df(spark, []), 0)
    rows = [
        *[(1, "a", "x", None, 3, None)] * 30,
        (1, "a", "x", None, 2, False),
        (2, "a", "x", None, None, False),
    ]
    rows += [
        (3, "a", "x", None, 9, False),
        (3, None, None, None, None, True),
        (4, None, None, "v", None, True),
    ]
    rows += [*[(None, "b", "x", "v", 5, False)] * 2, (None, "b", "x", "v", 5, True)]
    rollup.apply(with_conflicting_columns(create_changes_df(spark, rows)), 1)
    assert_rows(rollup.totals(), [("a", "x", None, 2, 3), ("b", "x", "v", 2, 10)])


def test_random_batches_and_compaction_match_a_recount(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_counts, "_MAX_TOTALS_FOLDERS", 2)
    rng, latest_by_key, rollup = random.Random(0), {}, TokenRollup(spark, str(tmp_path))
    for batch_id in range(5):
        rows = [
            (
                doc_id,
                rng.choice("ab"),
                None,
                rng.choice(["v", None]),
                rng.randrange(9),
                rng.random() < 0.3,
            )
            for doc_id in rng.sample(range(30), 20)
        ]
        latest_by_key |= {(row[0], row[3]): row for row in rows}
        rollup.apply(create_changes_df(spark, rows), batch_id)
        if batch_id == 2:
            rollup.compact()
    active_rows = [row for row in latest_by_key.values() if not row[5]]
    doc_counts = Counter(row[1:4] for row in active_rows)
    expected = [
        (*group, count, sum(row[4] for row in active_rows if row[1:4] == group))
        for group, count in doc_counts.items()
    ]
    assert_rows(rollup.totals(), expected)
