"""Repair malformed data that would make the standard cleaning drop a listing or lose one of its values.

Only unambiguous values are rewritten. The output is still raw strings in the store's canonical formats,
so it is a drop-in replacement for the stored catalogue in any other job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import with_primary_category
from shelflens.functions.arrays import matching_condition_names
from shelflens.functions.listing import (
    LONG_DATE_FORMAT,
    first_list_item,
    long_form_timestamp,
)
from shelflens.functions.numbers import is_number, full_match
from shelflens.operators.ranking import mode_per_group
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.schemas import LISTING_DETAILS, LISTING_FIELDS
from shelflens.sources.tables import read_table

_AMOUNT = r"[0-9]++(?:\.[0-9]++)?"
_THOUSANDS = r"[0-9]{1,3}(?:,[0-9]{3})++"
# Fallback date formats, each with the regex that a value must match before parsing is attempted.
_DATE_FORMATS = {
    "MMMM d, yyyy": "[A-Za-z]+ [0-9]{1,2}, [12][0-9]{3}",
    "MMM d, yyyy": "[A-Za-z]{3} [0-9]{1,2}, [12][0-9]{3}",
    "MMMM d yyyy": "[A-Za-z]+ [0-9]{1,2} [12][0-9]{3}",
    "d MMMM yyyy": "[0-9]{1,2} [A-Za-z]+ [12][0-9]{3}",
    "yyyy-MM-dd": "[12][0-9]{3}-[0-9]{2}-[0-9]{2}",
}


def _rewrite_if_matches(field: str, pattern: str, replacement: str) -> Column:
    return F.when(
        full_match(field, pattern), F.regexp_replace(field, pattern, replacement)
    )


def _strip_commas(field: str, pattern: str) -> Column:
    return F.when(full_match(field, pattern), F.replace(field, F.lit(",")))


def _to_long_date(field: str) -> Column:
    dates = (
        F.when(full_match(field, pattern), F.try_to_date(field, fmt))
        for fmt, pattern in _DATE_FORMATS.items()
    )
    return F.when(
        long_form_timestamp(field).isNull(),
        F.date_format(F.coalesce(*dates), LONG_DATE_FORMAT),
    )


def _repair_expressions() -> dict[str, Column]:
    """Map each repairable field to an expression for its normalized value, null if no repair is needed or possible."""
    count_from_millions = (
        F.replace("reviews", F.lit("M")).try_cast("decimal(12,6)") * 1_000_000
    )
    return {
        "rating": _rewrite_if_matches("rating", "([0-9]),([0-9])", "$1.$2"),
        "reviews": _strip_commas("reviews", _THOUSANDS).when(
            full_match("reviews", f"{_AMOUNT}M"),
            count_from_millions.cast("long").cast("string"),
        ),
        "app_size": _strip_commas("app_size", f"{_THOUSANDS}[Kk]").otherwise(
            _rewrite_if_matches("app_size", f"({_AMOUNT}) ?(?:MB|MM|m)", "$1M")
        ),
        "app_type": F.expr("decode(app_type, 'free', 'Free', 'paid', 'Paid')"),
        "price": _strip_commas("price", rf"\${_THOUSANDS}(?:\.[0-9]+)?").otherwise(
            _rewrite_if_matches("price", rf"US\$({_AMOUNT})|({_AMOUNT})\$", r"\$$1$2")
        ),
        "last_updated": _to_long_date("last_updated"),
    }


def _realign_shifted_rows(apps: DataFrame) -> DataFrame:
    """Shift values one column to the right in rows missing the category field, and flag those rows as ``shifted``.

    The category is imputed as the most frequent one for the row's first genre.
    """
    is_shifted = (
        F.isnull("android_ver")
        & is_number("category")
        & F.col("installs").isin("Free", "Paid")
    )
    flagged = apps.withColumn("shifted", is_shifted.eqNullSafe(True))
    realigned_columns = [
        F.col(source).alias(target)
        for source, target in zip(LISTING_DETAILS, LISTING_DETAILS[1:])
    ]
    realigned = (
        flagged.filter("shifted")
        .select("app", *realigned_columns, "shifted")
        .withColumn("genre", first_list_item("genres"))
    )
    category_lookup = mode_per_group(
        with_primary_category(apps).withColumn("genre", first_list_item("genres")),
        ["genre"],
        "category",
    )
    return flagged.filter("NOT shifted").unionByName(
        skew_join(
            realigned, materialize_if_needed(category_lookup), ["genre"], "left"
        ).drop("genre")
    )


def repair_listings(apps: DataFrame) -> DataFrame:
    """Repair listings where possible and record the fixes in ``repairs``: "shifted" and any rewritten field names."""
    corrections = _repair_expressions()
    corrected = _realign_shifted_rows(apps).withColumns(
        {f"new_{name}": expr for name, expr in corrections.items()}
    )
    repairs = matching_condition_names(
        {"shifted": F.col("shifted")}
        | {name: F.isnotnull(f"new_{name}") for name in corrections}
    )
    repaired = corrected.withColumns(
        {name: F.coalesce(f"new_{name}", name) for name in corrections}
    )
    return repaired.select(*LISTING_FIELDS, repairs.alias("repairs"))


def repaired_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign shifted listings and normalize malformed numbers, prices and dates so that cleaning keeps them."""
    return repair_listings(read_table(spark, data_dir, "apps"))
