"""Example-based tests for scalar parsing and conversion functions."""

from datetime import datetime, timedelta

import pytest
from shelflens.functions import listing
from shelflens.functions.times import timestamp_ntz_literal, period_number
from tests.builders import as_frame
from tests.comparison import NAN, assert_rows

NON_NUMERIC_CASES = dict.fromkeys(
    [
        "nan",
        "NAN",
        " NaN",
        "4,3",
        "4.5f",
        "Infinity",
        "0x1p3",
        "1\n",
        "\t1",
        ".",
        "",
        "٣",
        None,
    ]
)


def test_parses_os_versions(spark):
    examples = [
        ("4.0.3 and up", 4, 0),
        ("4.10 - 7.1", 4, 10),
        ("4.4W and up", 4, 4),
        ("10 and up", 10, 0),
        ("4.12345", None, None),
        ("Varies with device", None, None),
    ]
    raw_df = as_frame(spark, "raw string", examples)
    assert_rows(raw_df.select("raw", *listing.os_version("raw")), examples)


def test_period_boundaries_have_microsecond_precision(spark):
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    noon = datetime(2024, 3, 10, 12)
    timestamps = noon - microsecond, noon, noon + hour - microsecond
    before, first, last = (
        spark.range(1)
        .select(*(period_number(timestamp_ntz_literal(ts), hour) for ts in timestamps))
        .first()
    )
    assert before + 1 == first == last
