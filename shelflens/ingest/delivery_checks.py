"""File-level checks on CSV deliveries for schema drift that positional column mapping would hide."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.csv_line import field_values, raw_fields
from shelflens.functions.numbers import is_malformed_number, full_match
from shelflens.sources.deliveries import HEADER_LINE, is_record
from shelflens.sources.schemas import REVIEW_FIELDS
from shelflens.sources.tables import read_table

# Normalised catalogue header: lowercase, with spaces and underscores removed.
EXPECTED_HEADER = [
    "app",
    "category",
    "rating",
    "reviews",
    "size",
    "installs",
    "type",
    "price",
    "contentrating",
    "genres",
    "lastupdated",
    "currentver",
    "androidver",
]


def with_header(file_stats: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a ``header`` column with each file's header fields, or null if the file has no header."""
    headers = lines.filter(F.col("line_no") == HEADER_LINE).groupBy("file_name")
    return file_stats.join(
        headers.agg(field_values(F.min("line_text")).alias("header")),
        "file_name",
        "left",
    )


def normalise_header(header: str) -> Column:
    """Lowercase header fields and remove spaces and underscores, as in :data:`EXPECTED_HEADER`."""
    return F.transform(
        header, lambda name: F.translate(name, f"{ascii_uppercase} _", ascii_lowercase)
    )


def header_status(header: str) -> Column:
    """Classify a header as "match", "reordered" or "different" relative to the expected header."""
    names = normalise_header(header)
    return (
        F.when(names == F.lit(EXPECTED_HEADER), "match")
        .when(F.sort_array(names) == F.lit(sorted(EXPECTED_HEADER)), "reordered")
        .otherwise("different")
    )


def check_catalogue_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its records, blank lines and records with the wrong field count."""
    has_wrong_field_count = F.size(raw_fields("line_text")) != len(EXPECTED_HEADER)
    counts = lines.groupBy("file_name").agg(
        F.count_if(is_record()).alias("record_count"),
        F.count_if(~is_record() & (F.col("line_no") != HEADER_LINE)).alias(
            "blank_count"
        ),
        F.count_if(is_record() & has_wrong_field_count).alias("wrong_width_count"),
    )
    return with_header(counts, lines).select(
        "file_name", header_status("header").alias("header_status"), *counts.columns[1:]
    )


def infer_field_types(lines: DataFrame, num_fields: int) -> DataFrame:
    """Infer the narrowest type that fits every record for each of a file's first ``num_fields`` fields."""
    value = F.get("fields", F.col("field_no") - 1)
    counts = (
        lines.select(
            "file_name", F.when(is_record(), field_values("line_text")).alias("fields")
        )
        .withColumn("field_no", F.explode(F.sequence(F.lit(1), F.lit(num_fields))))
        .groupBy("file_name", "field_no")
        .agg(
            F.count(value).alias("filled_count"),
            F.count_if(is_malformed_number(value)).alias("non_numeric_count"),
            F.bool_and(full_match(value, "[+-]?[0-9]{1,18}")).alias("all_integers"),
        )
    )
    inferred_type = (
        F.when(F.expr("filled_count = 0 OR non_numeric_count > 0"), "string")
        .when(F.col("all_integers"), "integer")
        .otherwise("double")
    )
    return with_header(counts, lines).select(
        "file_name",
        "field_no",
        F.get("header", F.col("field_no") - 1).alias("column_name"),
        inferred_type.alias("inferred_type"),
        "filled_count",
        "non_numeric_count",
    )


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and field counts of each catalogue delivery to detect renamed or reordered columns."""
    return check_catalogue_files(read_table(spark, data_dir, "app_csv_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each review delivery to find files whose score columns are inferred as strings."""
    return infer_field_types(
        read_table(spark, data_dir, "review_csv_lines"), len(REVIEW_FIELDS)
    )
