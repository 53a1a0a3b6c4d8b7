"""Duplicate detection for review deliveries. Reviews have no id, so duplicate loads would otherwise go unnoticed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.text import has_text
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.deliveries import arrival_order, arrival_times, parse_records
from shelflens.sources.schemas import REVIEW_FIELDS
from shelflens.sources.tables import read_tables


def _review_digest() -> Column:
    """Hash all five fields to avoid shuffling text. Placeholders are indistinguishable, so their digest is null."""
    content = F.to_json(F.array(*REVIEW_FIELDS))
    return F.when(has_text("translated_review"), F.unhex(F.sha2(content, 256))).alias(
        "digest"
    )


def measure_overlap(
    records: DataFrame, stored: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Count the placeholder, duplicate and new records in each file.

    Each record falls into the first matching category: placeholder without text, duplicate of a ``stored``
    review, duplicate of a record in a file that arrived earlier, duplicate within its own file, or new.
    """
    delivered = materialize_if_needed(
        records.groupBy("file_name", _review_digest()).count()
    )
    first_seen = (
        skew_join(delivered, arrival_times(receipts), ["file_name"], "left")
        .select("digest", arrival_order().alias("arrival"))
        .unionByName(stored.select(_review_digest()), allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("arrival")["file_name"].alias("first_file"),
            F.bool_or(F.isnull("arrival")).alias("stored"),
        )
    )
    return (
        skew_join(delivered, first_seen, ["digest"], "left")
        .groupBy("file_name")
        .agg(
            F.expr("sum(count) AS record_count"),
            F.expr("sum(if(digest IS NULL, count, 0)) AS placeholder_count"),
            F.expr("sum(if(stored, count, 0)) AS stored_count"),
            F.expr(
                "sum(if(NOT stored AND first_file != file_name, count, 0)) AS earlier_file_count"
            ),
            F.expr(
                "sum(if(NOT stored AND first_file = file_name, count - 1, 0)) AS repeat_count"
            ),
            F.expr("count_if(NOT stored AND first_file = file_name) AS new_count"),
        )
    )


def review_delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the already stored or delivered records in each review delivery to detect duplicate loads."""
    lines, stored, receipts = read_tables(
        spark, data_dir, "review_csv_lines", "app_reviews", "csv_receipts"
    )
    return measure_overlap(parse_records(lines, REVIEW_FIELDS), stored, receipts)
