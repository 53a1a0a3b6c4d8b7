"""Additional aggregate functions, composed from Spark built-ins that support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions import as_column


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean of non-null values, or null if their total weight is zero or null."""
    value = as_column(value)
    weight = as_column(weight).cast("double")
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def pooled_mean(total: Column | str, count: Column | str) -> Column:
    """Return the overall mean from partial sums and counts, or null if there are no values."""
    return F.try_divide(F.sum(total), F.sum(count))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value, counting null as a value."""
    non_null_count = F.count(value)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(value) != F.max(value))
    )
