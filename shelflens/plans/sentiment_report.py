"""Compute each app's average review sentiment directly from the review files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shelflens.cli import run_job
from shelflens.sources.csv_files import infer_schema, read_csv
from shelflens.sources.deliveries import restore_reviews
from shelflens.sources.schemas import REVIEW_FIELDS
from shelflens.storage.folders import scratch_folder

# Override schema inference: a single "nan" would make the polarity a string, and the app "007" would become 7.
_TYPE_OVERRIDES = {"app": StringType(), "sentiment_polarity": DoubleType()}
_AVERAGE_SENTIMENT_SQL = "SELECT app, avg(sentiment_polarity) AS average_sentiment_polarity FROM {reviews} GROUP BY app"


def read_inferred_reviews(spark: SparkSession, reviews_path: str) -> DataFrame:
    """Read reviews with the standard column names and inferred types, applying ``_TYPE_OVERRIDES``."""
    inferred = {
        name: field.dataType
        for name, field in zip(REVIEW_FIELDS, infer_schema(spark, reviews_path))
    }
    types = inferred | _TYPE_OVERRIDES
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in REVIEW_FIELDS]
    )
    return read_csv(spark, reviews_path, schema)


def run(spark: SparkSession, reviews_path: str) -> DataFrame:
    """Average the sentiment polarity of each app in the review files.

    Unparseable polarities are ignored; an app with no valid polarity still appears, with a null mean.
    A literal NaN makes the mean NaN. Registers the records as the temp view "reviews".
    """
    reviews = read_inferred_reviews(spark, reviews_path)
    reviews.createOrReplaceTempView("reviews")
    # Another job in the session may replace the view, so bind the query directly to this DataFrame.
    return spark.sql(_AVERAGE_SENTIMENT_SQL, reviews=reviews)


def average_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each app's sentiment polarity over the archived review deliveries."""
    return run(
        spark, restore_reviews(spark, data_dir, scratch_folder(spark, "deliveries"))
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_job("shelflens-sentiment-report", run, ["reviews_path"], argv)


if __name__ == "__main__":
    main()
