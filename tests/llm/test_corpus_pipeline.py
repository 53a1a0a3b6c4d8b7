"""Tests for the pipeline from raw documents to token IDs, using a corpus with a targeted case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.builders import as_frame, data_files
from tests.comparison import assert_rows
from tests.interruptions import stopped_at_commit
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_synthetic_language_text(seed, num_words):
    """Generate deterministic text in a synthetic language of random three-syllable words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "ne", "tu", "ra", "so"], k=3))
        for _ in range(num_words)
    )


def write_corpus(spark, data_dir, docs):
    rows = [
        (doc_id, text, "xx" if doc_id == 1 else None, "web", len(text or ""))
        for doc_id, text in docs
    ]
    with_conflicting_columns(as_frame(spark, DOCUMENT_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet", "overwrite"
    )
    benchmark_df = as_frame(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet", "overwrite")
    return str(data_dir)


QUESTION = generate_synthetic_language_text(100, 20)
PASSAGE = generate_synthetic_language_text(101, 60)
CLEAN_DOCS = [
    (1, generate_synthetic_language_text(1, 900)),
    (2, f"{generate_synthetic_language_text(2, 200)} {PASSAGE}"),
    (3, "kalomi"),
    (None, generate_synthetic_language_text(4, 50_000)),
]
DIRTY_DOCS = [
    (10, None),
    (11, ""),
    (12, "кошка сидит на улице"),
    CLEAN_DOCS[0],
    (20, CLEAN_DOCS[0][1]),
    (21, f"{CLEAN_DOCS[0][1]} soso"),
    (
        30,
        f"{generate_synthetic_language_text(30, 80)}\n{PASSAGE} {generate_synthetic_language_text(31, 80)}",
    ),
    (31, PASSAGE),
    (40, f"{generate_synthetic_language_text(40, 100)} {QUESTION.upper()}"),
]


def test_stages_remove_dirty_documents_and_restart_reuses_completed_stages(
    spark, tmp_path, capsys
):
    data_dir = write_corpus(spark, tmp_path / "in", CLEAN_DOCS + DIRTY_DOCS)
    output_dir = tmp_path / "out"
    with stopped_at_commit(3):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    committed_files = data_files(output_dir / "corpus" / "simhash_near_dedup")
    corpus_pipeline.main([data_dir, str(output_dir)])
    assert "tokens" in capsys.readouterr().out
    assert data_files(output_dir / "corpus" / "simhash_near_dedup") == committed_files

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/corpus/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [stage_df.count() for stage_df in stage_dfs] == [10, 7, 6, 5, 5]
    assert all(
        stage_df.schema == spark.read.parquet(f"{data_dir}/documents.parquet").schema
        for stage_df in stage_dfs[:-1]
    )
    expected_docs = [
        *CLEAN_DOCS,
        (
            30,
            f"{generate_synthetic_language_text(30, 80)}\n{generate_synthetic_language_text(31, 80)}",
        ),
    ]
    assert_rows(
        stage_dfs[-1].select("doc_id", "text", "n_chars", "lossless"),
        [(*doc, len(doc[1]), True) for doc in expected_docs],
    )
    assert_conflicting_columns_preserved(stage_dfs[-1])


def test_changed_input_invalidates_completed_stages(spark, tmp_path):
    for docs in (CLEAN_DOCS[:1], CLEAN_DOCS[:2]):
        corpus_df = corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "in", docs), str(tmp_path / "out")
        )
        assert_rows(corpus_df.select("doc_id", "text"), docs)


EMPTY_DOCS = [(1, None), (2, ""), (3, " \n"), (None, None)]
LONG = (4, generate_synthetic_language_text(5, 60_000))
REPEATED = (5, PASSAGE)
SHARING_ITS_ID = (5, QUESTION)
DUPLICATE_DOCS = [(6, PASSAGE), (None, PASSAGE)]
EDGE_CASE_ROWS = [
    *EMPTY_DOCS,
    LONG,
    REPEATED,
    REPEATED,
    SHARING_ITS_ID,
    *DUPLICATE_DOCS,
]
RETAINED_EDGE_CASE_ROWS = {
    "language_id": [LONG, REPEATED, REPEATED, SHARING_ITS_ID, *DUPLICATE_DOCS],
    "simhash_near_dedup": [EMPTY_DOCS[0], LONG, REPEATED, SHARING_ITS_ID],
    "substring_dedup": [*EMPTY_DOCS, LONG, REPEATED, REPEATED, SHARING_ITS_ID],
    "benchmark_decontamination": [
        *EMPTY_DOCS,
        LONG,
        REPEATED,
        REPEATED,
        *DUPLICATE_DOCS,
    ],
    "byte_bpe": EDGE_CASE_ROWS,
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_without_upstream_filtering(
    spark, tmp_path, like_a_cluster, name, stage
):
    rows = [(*row, "xx" if row == LONG else None, None, None) for row in EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(as_frame(spark, DOCUMENT_SCHEMA, rows))
    data_dir = write_corpus(spark, tmp_path, [])
    result_df = stage(spark, docs_df, data_dir)
    assert_rows(result_df.select("doc_id", "text"), RETAINED_EDGE_CASE_ROWS[name])
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_corpus(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])), [])
