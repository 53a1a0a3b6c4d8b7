"""Strict parsing of numbers from strings.

A plain cast is too permissive for this data: it parses the placeholder ``nan`` as NaN, which propagates
through averages, and it accepts ``4.5f`` or ``Infinity``. Strings are therefore validated with a regex first.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions import as_column

_PLAIN_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL = rf" *+{_PLAIN_DECIMAL}(?:[eE][+-]?[0-9]++)? *+"


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike a ``$`` anchor, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_number(text: Column | str) -> Column:
    """Check whether a string is a decimal (sign, exponent and surrounding spaces allowed) or exactly ``NaN``."""
    return full_match(text, f"{_DECIMAL}|NaN")


def is_malformed_number(text: Column | str) -> Column:
    """Check whether a field is non-null and non-numeric. Never null."""
    return is_number(text).eqNullSafe(False)


def is_finite(value: Column | str) -> Column:
    """Check whether a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def isin_numbers(expression: str, numbers: Collection[int]) -> Column:
    """Build an ``IN`` predicate as a single SQL string, avoiding the per-value JVM calls of ``isin``."""
    return F.expr(
        f"{expression} IN ({', '.join(f'{number}L' for number in numbers)})"
        if numbers
        else "false"
    )


def number(text: Column | str) -> Column:
    """Parse a string as a double, preserving ``NaN``; null if non-numeric."""
    text = as_column(text)
    return F.when(is_number(text), text.try_cast("double"))


def finite_number(text: Column | str) -> Column:
    """Parse like :func:`number`, but also return null for NaN and values that overflow a double."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when(full_match(text, _DECIMAL) & is_finite(value), value)


def parse_long(text: Column | str) -> Column:
    """Parse a decimal string (no exponent or spaces) as a long, truncating the fraction; null on overflow."""
    text = as_column(text)
    integer_part = F.substring_index(text, ".", 1)
    value = F.when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("long")
    )
    return F.when(full_match(text, _PLAIN_DECIMAL), value)


def parse_count(text: Column | str) -> Column:
    """Parse a string of 1 to 12 digits as a long; null for any other input."""
    text = as_column(text)
    return F.when(full_match(text, "[0-9]{1,12}"), text.try_cast("long"))
