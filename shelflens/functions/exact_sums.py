"""Exact sums of doubles that support retracting values without floating-point drift.

A finite double is represented as integer ``units`` times a power-of-two ``scale``. Units of the same scale add
and subtract exactly, regardless of the order or number of operations. NaN and each infinity are one unit of
their own scale, so they affect a mean only until they are retracted. Null has a null scale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions.numbers import is_finite

_MANTISSA_BITS = 53
_MIN_EXPONENT = -1074


def scale_and_units(value: Column) -> tuple[Column, Column]:
    """Decompose a value into a scale (the grouping key) and the integer units to sum."""
    exponent = F.greatest(
        F.floor(F.log2(F.abs(value))) - _MANTISSA_BITS, F.lit(_MIN_EXPONENT)
    )
    scale = F.when(is_finite(value), F.pow(2.0, exponent)).otherwise(value)
    units = F.when(is_finite(value), (value / scale).cast("long")).otherwise(1)
    return scale, units.cast("decimal(20,0)")


def mean_over_scales(scale: Column, units_col: str, count_col: str) -> Column:
    """Aggregate per-scale totals into the mean of non-null values. Expects one row per scale with a nonzero count."""
    total = F.sum(F.col(units_col).cast("double") * scale)
    return F.try_divide(total, F.sum(F.when(F.isnotnull(scale), F.col(count_col))))
