"""Lossless export of raw reviews as CSV delimited by the section sign.

The files follow RFC 4180: values containing a delimiter, quote or line break are quoted, and embedded quotes are
doubled. Null is written as an empty field and an empty string as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelflens.sources.schemas import RAW_REVIEW
from shelflens.sources.tables import read_table
from shelflens.storage.folders import output_folder
from shelflens.storage.sinks import EXPORT_CSV_OPTIONS, write_delimited

FOLDER = "review_exchange"

# By default, Spark uses NUL to escape the escape character and drops it from quoted text.
_CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
_RECORDS_PER_FILE = 1_000_000


def write_exchange(reviews: DataFrame, path: str) -> None:
    """Write raw reviews in the exchange format."""
    write_delimited(
        reviews, path, maxRecordsPerFile=_RECORDS_PER_FILE, **_CSV_QUOTE_OPTIONS
    )


def read_exchange(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reviews in the exchange format."""
    # The reader converts any value equal to nullValue (by default the empty string) to null. Unquoted empty
    # fields are null regardless of this option, so a random sentinel preserves all real values.
    options = (
        EXPORT_CSV_OPTIONS
        | _CSV_QUOTE_OPTIONS
        | {"multiLine": True, "nullValue": uuid.uuid4().hex}
    )
    return spark.read.options(**options).csv(path, RAW_REVIEW)


def delimited_review_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw reviews in the lossless CSV exchange format and read them back."""
    path = output_folder(spark, output_dir, FOLDER)
    write_exchange(read_table(spark, data_dir, "app_reviews"), path)
    return read_exchange(spark, path)
