"""Parse and restore CSV deliveries that are archived as tables with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.csv_line import is_blank, value_at, with_fields
from shelflens.parallel import run_concurrently
from shelflens.sources.csv_files import WHOLE_LINE_OPTIONS
from shelflens.sources.schemas import LISTING_FIELDS, REVIEW_FIELDS
from shelflens.sources.tables import read_table

HEADER_LINE = 1

# Always write CRLF so that a trailing carriage return in the data is not mistaken for part of the line ending.
_VERBATIM_OPTIONS = WHOLE_LINE_OPTIONS | {
    "lineSep": "\r\n",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_record() -> Column:
    """Return a predicate matching archived lines that are neither headers nor blank (only spaces)."""
    return (F.col("line_no") != HEADER_LINE) & ~is_blank("line_text")


def parse_records(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse each record's fields into ``column_names``, keeping the input columns and adding ``field_count``."""
    parsed_lines = with_fields(lines.filter(is_record()), "line_text")
    field_exprs = [
        f"{value_at(position)} AS {name}" for position, name in enumerate(column_names)
    ]
    return parsed_lines.selectExpr(
        *lines.columns, "size(fields) AS field_count", *field_exprs
    )


def arrival_times(receipts: DataFrame) -> DataFrame:
    """Return ``arrived_at`` for each logged file: the time its last chunk was received."""
    return receipts.groupBy("file_name").agg(F.max("received_at").alias("arrived_at"))


def arrival_order() -> Column:
    """Return a sort key that orders files by ``arrived_at`` (nulls last), then by name."""
    return F.struct(F.isnull("arrived_at").alias("unlogged"), "arrived_at", "file_name")


def _pad_blank_line(line: Column) -> Column:
    """Append an empty field to a line of only spaces and control characters so that Spark does not skip it."""
    return F.when(
        (line < "!") & ~line.rlike(r"[^\x00-\x20]"), F.concat(line, F.lit(","))
    ).otherwise(line)


def restore_files(
    lines: DataFrame,
    column_names: Sequence[str],
    folder: str,
    per_delivery: bool = False,
) -> str:
    """Write archived records back to CSV files with ``column_names`` as the header, and return the folder.

    Each task writes its own input partition, so there is no shuffle and a large delivery spans many
    files. ``per_delivery`` partitions the output by delivery so that :func:`delivery_name` can recover the name.
    """
    columns = [_pad_blank_line(F.col("line_text")).alias(",".join(column_names))]
    if per_delivery:
        columns.append(F.hex("file_name").alias("delivery"))
    writer = (
        lines.filter(is_record()).select(*columns).write.options(**_VERBATIM_OPTIONS)
    )
    writer.partitionBy(["delivery"] if per_delivery else []).csv(
        folder, "overwrite", header=True
    )
    return folder


def restore_catalogue(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Restore the archived catalogue deliveries inside ``folder`` and return their path."""
    return restore_files(
        read_table(spark, data_dir, "app_csv_lines"),
        LISTING_FIELDS,
        f"{folder}/catalogue",
    )


def restore_reviews(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Restore the archived review deliveries inside ``folder`` and return their path."""
    return restore_files(
        read_table(spark, data_dir, "review_csv_lines"),
        REVIEW_FIELDS,
        f"{folder}/reviews",
    )


def restore_both(spark: SparkSession, data_dir: str, folder: str) -> list[str]:
    """Restore the catalogue and review deliveries concurrently inside ``folder`` and return both paths."""
    return run_concurrently(
        spark,
        lambda: restore_catalogue(spark, data_dir, folder),
        lambda: restore_reviews(spark, data_dir, folder),
    )


def delivery_name() -> Column:
    """Return the delivery name from a row's partition path, falling back to its source file name."""
    partition_segment = F.regexp_substr(
        "_metadata.file_path", F.lit(r"/delivery=[^/]*(?=/[^/]*\z)")
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return F.coalesce(
        F.unhex(F.substring_index(partition_segment, "=", -1)).cast("string"), file_name
    )
