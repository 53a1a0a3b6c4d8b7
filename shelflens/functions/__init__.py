"""Column expressions for parsing raw app store data without raising on malformed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Return a Column from a column or column name, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column
