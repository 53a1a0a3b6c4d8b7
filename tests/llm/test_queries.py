"""End-to-end tests for the corpus queries that no other test compares with an exact result."""

import pytest

from shelflens.llm import queries
from tests.comparison import assert_matches_statement
from tests.llm.corpora import read_sample_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.repeated_passage_removal,
        queries.best_inner_products,
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_statement(query(spark, corpus_dir), query, corpus_dir)


@pytest.mark.parametrize(
    "query", [queries.document_quality, queries.document_languages]
)
def test_scores_every_edge_case_document(spark, odd_corpus_dir, query):
    rows = query(spark, odd_corpus_dir).collect()
    assert sorted(row[:1] for row in rows) == read_sample_rows(
        odd_corpus_dir, "documents", "doc_id"
    )
    assert all(None not in row and 0 <= row.score <= 1 for row in rows)
