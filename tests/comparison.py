"""Helpers for comparing Spark results with DuckDB results and hand-written expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelflens.sql import prepend_shared_ctes, load_sql_statement

NAN = math.nan


def _normalise_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(map(_normalise_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting arrays to tuples and timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def run_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
                )
        relation = connection.sql(sql)
        return list(relation.columns), [
            tuple(map(_normalise_value, row)) for row in relation.fetchall()
        ]


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the raw tables and shared CTEs and return its rows."""
    return run_duckdb(data_dir, prepend_shared_ctes(sql))[1]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        repr(round(value, 7) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and floating-point rounding."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(
        (tuple(map(_normalise_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_statement(df: DataFrame, query, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the query's SQL statement run in DuckDB on ``data_dir``."""
    expected_columns, expected = run_duckdb(data_dir, load_sql_statement(query))
    assert df.columns == expected_columns
    assert_rows(df, expected)
