"""Delivery ingestion: write valid records to a landing table and quarantine the rest with their raw line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.cleaning import has_malformed, is_empty, parse_numbers
from shelflens.sources.deliveries import parse_records
from shelflens.sources.schemas import (
    LISTING_FIELDS,
    REVIEW_FIELDS,
    REVIEW_SCORES,
    REVIEW_TEXTS,
)
from shelflens.sources.tables import read_table
from shelflens.storage.folders import output_folder
from shelflens.storage.sinks import write_tables


def land_catalogue(lines: DataFrame, path: str) -> DataFrame:
    """Write records with the expected field count to the "landing" table and the rest to "quarantine"."""
    is_accepted = F.col("accepted")
    records = (
        parse_records(lines, LISTING_FIELDS)
        .withColumn("accepted", F.col("field_count") == len(LISTING_FIELDS))
        .withColumn("line_text", F.when(~is_accepted, F.col("line_text")))
    )
    return write_tables(
        records, path, F.when(is_accepted, "landing").otherwise("quarantine")
    )


def land_reviews(lines: DataFrame, path: str) -> DataFrame:
    """Write valid, typed records to the "reviews" table and the rest to "quarantine".

    ``outcome`` is "bad_number" if a score is malformed, "empty" if no field has a value, and "kept" otherwise.
    """
    records = parse_records(lines, REVIEW_FIELDS).withColumn(
        "malformed", has_malformed(REVIEW_SCORES)
    )
    outcome = (
        F.when(F.col("malformed"), "bad_number")
        .when(is_empty(REVIEW_TEXTS, REVIEW_SCORES), "empty")
        .otherwise("kept")
    )
    is_accepted = F.col("outcome") == "kept"
    classified = (
        parse_numbers(records, REVIEW_SCORES)
        .withColumn("outcome", outcome)
        .withColumn("line_text", F.when(~is_accepted, F.col("line_text")))
        .drop("malformed")
    )
    return write_tables(
        classified, path, F.when(is_accepted, "reviews").otherwise("quarantine")
    )


def catalogue_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest catalogue deliveries with line-level lineage; quarantine records with the wrong field count."""
    lines = read_table(spark, data_dir, "app_csv_lines")
    stored = land_catalogue(lines, output_folder(spark, output_dir, "landed_catalogue"))
    return stored.select("line_id", "file_name", "line_no", "accepted", *LISTING_FIELDS)


def review_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest review deliveries into a typed table; quarantine invalid records with the rejection reason."""
    lines = read_table(spark, data_dir, "review_csv_lines")
    stored = land_reviews(lines, output_folder(spark, output_dir, "landed_reviews"))
    return stored.select("line_id", "outcome", *REVIEW_FIELDS)
