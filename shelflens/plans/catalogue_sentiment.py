"""Enrich the cleaned catalogue with each app's average review sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.cli import run_job
from shelflens.operators.cleaning import is_empty
from shelflens.operators.skew import is_small, materialize_if_needed
from shelflens.plans import clean_catalogue
from shelflens.reviews.scores import average_sentiment
from shelflens.sources.csv_files import read_csv
from shelflens.sources.deliveries import restore_both
from shelflens.sources.schemas import REVIEW_SCORES, REVIEW_TEXTS, SCORED_REVIEW
from shelflens.sources.tables import read_published
from shelflens.storage.folders import scratch_folder
from shelflens.storage.sinks import publish

FOLDER = "catalogue_with_sentiment"


def read_sentiment(spark: SparkSession, reviews_path: str) -> DataFrame:
    """Return each app's mean polarity, excluding empty review records and those with a malformed score."""
    reviews = read_csv(spark, reviews_path, SCORED_REVIEW, reject_malformed=True)
    return average_sentiment(reviews.filter(~is_empty(REVIEW_TEXTS, REVIEW_SCORES)))


def attach_sentiment(catalogue: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join each listing to its app's sentiment (null if unmatched). No listing is added, dropped or duplicated.

    A large ``sentiment`` should be materialized first. Adaptive query execution can then split the listings of
    a hot app, and the catalogue need not be parsed again just to detect hot keys.
    """
    return catalogue.join(
        F.broadcast(sentiment) if is_small(sentiment) else sentiment, "app", "left"
    )


def run(
    spark: SparkSession,
    catalogue_path: str,
    reviews_path: str,
    output_dir: str,
    single_file: bool = False,
) -> DataFrame:
    """Clean the catalogue, join each app's average sentiment and write the result as gzip Parquet.

    Registers the two join inputs as the temp views "applications" and "reviews". Returns the written rows.
    """
    catalogue = clean_catalogue.run(spark, catalogue_path)
    # Materializing gives the averages a known size. If small, they are broadcast to avoid shuffling the wide catalogue.
    sentiment = materialize_if_needed(read_sentiment(spark, reviews_path))
    catalogue.createOrReplaceTempView("applications")
    sentiment.createOrReplaceTempView("reviews")
    path = f"{output_dir}/{FOLDER}"
    publish(attach_sentiment(catalogue, sentiment), path, single_file)
    return read_published(spark, path)


def catalogue_sentiment_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned catalogue with sentiment from the archived deliveries."""
    input_paths = restore_both(spark, data_dir, scratch_folder(spark, "deliveries"))
    return run(spark, *input_paths, output_dir or scratch_folder(spark, "export"))


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        "shelflens-catalogue-sentiment",
        run,
        ["catalogue_path", "reviews_path", "output_dir"],
        argv,
    )


if __name__ == "__main__":
    main()
