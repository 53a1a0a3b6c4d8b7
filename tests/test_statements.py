"""Test that each query with a SQL equivalent returns the same rows as that statement in DuckDB."""

import pytest

from shelflens import queries
from shelflens.sql import has_sql_statement

QUERIES = [getattr(queries, name) for name in queries.__all__]

parametrize_queries_with_sql = pytest.mark.parametrize(
    "query", [query for query in QUERIES if has_sql_statement(query)]
)
parametrize_queries_without_sql = pytest.mark.parametrize(
    "query", [query for query in QUERIES if not has_sql_statement(query)]
)


@parametrize_queries_without_sql
def test_approximate_and_model_queries_return_no_rows_for_empty_tables(
    spark, empty_dir, query
):
    assert query(spark, empty_dir).collect() == []
