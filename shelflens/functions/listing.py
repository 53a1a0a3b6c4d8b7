"""Parse the string fields of a catalogue listing into typed values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflens.functions import as_column
from shelflens.functions.numbers import parse_count, finite_number, full_match, number

# Source formats for lists, sizes and dates, and the fixed USD to EUR exchange rate.
LIST_SEPARATOR = ";"
SIZE_UNITS = ("M", "G", "K")
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
LONG_DATE_FORMAT = "MMMM d, yyyy"
EUROS_PER_DOLLAR = 0.9

_SECONDS_PER_DAY = 24 * 60 * 60
_OS_VERSION = r"\A([0-9]{1,4}+)(?:\.([0-9]{1,4}+))?+(?![0-9])"


def split_list(text: Column | str) -> Column:
    """Split a ``;``-delimited list into an array, preserving order, whitespace, empty items and duplicates."""
    return F.split(text, LIST_SEPARATOR)


def first_list_item(text: Column | str) -> Column:
    """Return the first item of a ``;``-delimited list."""
    return F.substring_index(text, LIST_SEPARATOR, 1)


def size_without_unit(text: Column | str) -> Column:
    """Extract the unscaled number from a size such as ``19M``; 0 unless it has an uppercase unit suffix.

    The standard catalogue publishes sizes this way. Use :func:`size_in_megabytes` to compare them.
    """
    unit = F.substring(text, -1, 1)
    return F.when(unit.isin(*SIZE_UNITS), number(F.replace(text, unit))).otherwise(0.0)


def size_in_megabytes(text: Column | str) -> Column:
    """Convert a size such as ``640k``, ``19M`` or ``1.4G`` to megabytes; null for any other format."""
    amount = F.regexp_substr(
        text, F.lit(r"\A[0-9]++(?:\.[0-9]++)?(?=[KMGkmg]\z)")
    ).try_cast("double")
    unit = F.substring(text, -1, 1)
    return amount * F.when(unit.isin("K", "k"), 1 / 1024).when(
        unit.isin("G", "g"), 1024.0
    ).otherwise(1.0)


def euro_price(
    text: Column | str,
    rate: float = EUROS_PER_DOLLAR,
    parse: Callable[[Column], Column] = finite_number,
) -> Column:
    """Convert a dollar price such as ``$4.99`` to euros, rounded half up to cents; null without a dollar sign."""
    text = as_column(text)
    return F.when(
        text.contains("$"), F.round(parse(F.substr(text, F.lit(2))) * rate, 2)
    )


def install_count(text: Column | str) -> Column:
    """Parse the lower bound of an install range such as ``10,000+``; null if malformed."""
    return parse_count(F.translate(text, ",+", ""))


def long_form_timestamp(text: Column | str) -> Column:
    """Parse a date such as ``January 7, 2018`` as midnight UTC in any session time zone; null if invalid."""
    well_formed = full_match(text, f"(?:{MONTHS}) [0-9]{{1,2}}, (?!0000)[0-9]{{4}}")
    return F.when(
        well_formed,
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{LONG_DATE_FORMAT} X")),
    )


def long_form_date(text: Column | str) -> Column:
    """Return the UTC date of :func:`long_form_timestamp`."""
    epoch_days = F.unix_seconds(long_form_timestamp(text)) / _SECONDS_PER_DAY
    return F.date_from_unix_date(epoch_days.cast("int"))


def os_version(text: Column | str) -> tuple[Column, Column]:
    """Extract the leading major and minor version from a requirement such as ``4.0.3 and up``.

    The minor version defaults to 0. Both are null unless the string starts with components of at most four digits.
    """
    is_parseable = as_column(text).rlike(_OS_VERSION)
    major, minor = (
        F.concat(F.lit("0"), F.regexp_extract(text, _OS_VERSION, group)).cast("int")
        for group in (1, 2)
    )
    return F.when(is_parseable, major), F.when(is_parseable, minor)
