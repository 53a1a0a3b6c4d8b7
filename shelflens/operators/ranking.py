"""Sorting, row numbering and top-k selection that never send a whole group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.arrays import array_literal
from shelflens.storage.folders import materialize

SLICE = "_slice"
POSITION_IN_SLICE = "_place_in_slice"

_SOURCE_PARTITION = "_origin"
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes this filter down as a window group limit, keeping only each group's top rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def mode_per_group(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's most frequent value, the smallest on a tie. Unlike ``mode``, this can spill to disk."""
    mode_value = F.min(F.struct(-F.col("count"), value_col))[value_col]
    return (
        df.groupBy(*by, value_col).count().groupBy(*by).agg(mode_value.alias(value_col))
    )


def sort_balanced(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by input partition so that a skewed sort key is spread over many tasks."""
    return (
        df.withColumn(_SOURCE_PARTITION, F.spark_partition_id())
        .orderBy(*order, _SOURCE_PARTITION)
        .drop(_SOURCE_PARTITION)
    )


def slice_in_order(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into sorted slices of similar size, adding each row's slice ID and position in it.

    The result is materialized because the range boundaries are sampled and must not change between reads.
    """
    # The low bits of monotonically_increasing_id hold the 0-based row index within the partition.
    position = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return materialize(
        sort_balanced(df, order).withColumns(
            {SLICE: F.spark_partition_id(), POSITION_IN_SLICE: position}
        )
    )


def global_position(sliced: DataFrame) -> Column:
    """Return the 0-based global index of each row from :func:`slice_in_order`. Collects only one count per slice."""
    sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=0
    )
    return F.get(array_literal(list(offsets), "bigint"), F.col(SLICE)) + F.col(
        POSITION_IN_SLICE
    )
