"""Column name escaping and collision avoidance for DataFrames with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_columns(df: DataFrame) -> list[Column]:
    """Return escaped references to all columns in schema order, for reselecting after later transformations."""
    return [named(name) for name in df.columns]


def unused_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate
