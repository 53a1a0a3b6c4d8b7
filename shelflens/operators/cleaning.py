"""Row-level cleaning of records whose numeric fields arrive as strings."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.numbers import is_malformed_number, number


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column or NaN in a double column. The string ``NaN`` does not count as missing."""
    return df.na.drop("any")


def is_complete(string_columns: Sequence[str]) -> Column:
    """Check that none of the string columns is null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in string_columns))


def is_empty(string_columns: Sequence[str], double_columns: Sequence[str]) -> Column:
    """Check that every string column is null and every double column is null or NaN."""
    missing_checks = [F.isnull(name) | F.isnan(name) for name in double_columns]
    return reduce(operator.and_, missing_checks, F.coalesce(*string_columns).isNull())


def has_malformed(columns: Sequence[str]) -> Column:
    """Check whether any of the string ``columns`` contains a non-numeric value."""
    return reduce(operator.or_, map(is_malformed_number, columns))


def drop_malformed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows flagged by :func:`has_malformed`."""
    return df.filter(~has_malformed(columns)) if columns else df


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the string ``columns`` as doubles. Non-numeric values become null."""
    return df.withColumns({name: number(name) for name in columns})
