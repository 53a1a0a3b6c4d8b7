"""Build the cleaned catalogue: complete listings with typed, renamed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.cli import run_job
from shelflens.functions.listing import (
    EUROS_PER_DOLLAR,
    euro_price,
    long_form_timestamp,
    split_list,
    size_without_unit,
)
from shelflens.functions.numbers import number, parse_long
from shelflens.operators.cleaning import drop_incomplete
from shelflens.sources.csv_files import read_csv
from shelflens.sources.deliveries import restore_catalogue
from shelflens.sources.schemas import LISTING_FIELDS, RAW_LISTING
from shelflens.storage.folders import scratch_folder

CLEAN_SCHEMA = (
    "app string, category array<string>, rating double, reviews bigint, size double, installs string, "
    "type string, price double, content_rating string, genres array<string>, last_updated timestamp, "
    "current_version string, minimum_android_version string"
)


def clean_listings(
    listings: DataFrame, euros_per_dollar: float = EUROS_PER_DOLLAR
) -> DataFrame:
    """Drop raw listings with nulls, then parse and rename columns in one projection that also works on streams.

    Columns other than the listing fields are passed through and placed first.
    """
    return drop_incomplete(listings).select(
        *(name for name in listings.columns if name not in LISTING_FIELDS),
        "app",
        split_list("category").alias("category"),
        number("rating").alias("rating"),
        parse_long("reviews").alias("reviews"),
        size_without_unit("app_size").alias("size"),
        "installs",
        F.col("app_type").alias("type"),
        euro_price("price", euros_per_dollar, parse=number).alias("price"),
        "content_rating",
        split_list("genres").alias("genres"),
        long_form_timestamp("last_updated").alias("last_updated"),
        F.col("current_ver").alias("current_version"),
        F.col("android_ver").alias("minimum_android_version"),
    )


def run(spark: SparkSession, catalogue_path: str) -> DataFrame:
    """Parse the catalogue files into typed listings with sizes, euro prices, dates and genre lists.

    Records with an empty field are dropped and duplicates are kept. Unparseable values become null
    and never fail the job. Free apps have a null price.
    """
    return clean_listings(read_csv(spark, catalogue_path, RAW_LISTING))


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the listings from the archived catalogue deliveries."""
    return run(
        spark, restore_catalogue(spark, data_dir, scratch_folder(spark, "deliveries"))
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_job("shelflens-clean-catalogue", run, ["catalogue_path"], argv)


if __name__ == "__main__":
    main()
