"""Exact cumulative counts and quantiles for groups that are too large for one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.operators.ordered import OrderedGroups
from shelflens.operators.skew import materialize_if_needed


def add_cumulative_counts(
    histogram: DataFrame, by: Sequence[str], value_col: str, few_values: bool = False
) -> DataFrame:
    """Add per-group cumulative counts to a histogram that has a ``count`` per group and value.

    Adds ``count_below`` and ``count_above``, the total counts of smaller and greater values, and ``group_count``.
    Set ``few_values`` to skip hot key detection when groups are known to have low cardinality, as with fixed bins.
    """
    count = F.col("count")
    groups = (
        OrderedGroups(by, [value_col], histogram)
        if few_values
        else OrderedGroups.of(materialize_if_needed(histogram), by, [value_col])
    )
    cumulative = (
        groups.with_total_before(count_below=count)
        .reversed()
        .with_total_before(count_above=count)
        .rows()
    )
    return cumulative.withColumn(
        "group_count", F.expr("count_below + count + count_above")
    )


def _quantile_position(quantile: float) -> str:
    return f"{quantile}D * (group_count - 1)"


def is_quantile_boundary(quantiles: Iterable[float]) -> Column:
    """Return whether a row from :func:`add_cumulative_counts` is an interpolation bound of any of the quantiles."""
    conditions = (
        f"count_below <= ceil({position}) AND count_below + count > floor({position})"
        for position in map(_quantile_position, quantiles)
    )
    return F.expr(" OR ".join(conditions))


def exact_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per histogram group, with its ``group_count`` and a column for each named quantile.

    Quantile p is linearly interpolated at position p * (n - 1) of the n sorted values. Unlike with Spark's
    ``percentile``, no task ever holds all the distinct values of a large group.
    """

    def interpolate(quantile: float) -> Column:
        bounds = F.when(is_quantile_boundary([quantile]), F.col(value_col))
        return F.min(bounds) + (F.max(bounds) - F.min(bounds)) * F.expr(
            f"{_quantile_position(quantile)} % 1"
        )

    return (
        add_cumulative_counts(histogram, by, value_col)
        .groupBy(*by, "group_count")
        .agg(
            *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
        )
    )
