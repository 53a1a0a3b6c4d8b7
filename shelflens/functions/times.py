"""Helpers for the feeds' timezone-naive timestamps, which must not be converted via the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions import as_column


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal with microsecond precision."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole ``duration`` periods between ``datetime.min`` and the timestamp."""
    return F.call_function(
        "div",
        as_column(timestamp) - timestamp_ntz_literal(datetime.min),
        interval_literal(duration),
    )
