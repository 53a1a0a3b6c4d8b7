"""Compute the count, average rating and average sentiment of reviewed listings per genre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.cli import run_job
from shelflens.functions.aggregates import weighted_mean
from shelflens.plans import clean_catalogue
from shelflens.plans.catalogue_sentiment import read_sentiment
from shelflens.reviews.scores import average_sentiment, well_formed_reviews
from shelflens.sources.deliveries import restore_both
from shelflens.sources.tables import read_published, read_tables
from shelflens.storage.folders import scratch_folder, temporary_folder
from shelflens.storage.sinks import publish

FOLDER = "genre_metrics"


def summarise_genres(listing_counts: DataFrame) -> DataFrame:
    """Aggregate by genre. Each input row represents ``count`` listings with the same genres, rating and sentiment."""
    return (
        listing_counts.withColumn("genre", F.explode("genres"))
        .groupBy("genre")
        .agg(
            F.sum("count").alias("count"),
            weighted_mean("rating", "count").alias("average_rating"),
            weighted_mean("average_sentiment_polarity", "count").alias(
                "average_sentiment_polarity"
            ),
        )
    )


def compute_genre_metrics(
    catalogue: DataFrame, sentiment: DataFrame, nan_as_null: bool = False
) -> DataFrame:
    """Compute genre metrics for the cleaned listings whose app has a row in ``sentiment``.

    A listing counts once per entry in its genre list, and duplicate listings count separately. A single
    NaN makes its genre's mean NaN, unless ``nan_as_null`` is set. Listings are pre-aggregated before the
    join, which reduces a heavily duplicated app to a few rows.
    """
    listing_counts = (
        catalogue.groupBy("app", "genres", "rating").count().join(sentiment, "app")
    )
    if nan_as_null:
        listing_counts = listing_counts.replace(
            float("nan"), None, ["rating", "average_sentiment_polarity"]
        )
    return summarise_genres(listing_counts)


def run(
    spark: SparkSession,
    catalogue_path: str,
    reviews_path: str,
    output_dir: str,
    single_file: bool = False,
) -> DataFrame:
    """Write the count, average rating and average sentiment per genre as gzip Parquet.

    Includes only listings whose app has a review with no malformed scores. Returns the written rows.
    """
    metrics = compute_genre_metrics(
        clean_catalogue.run(spark, catalogue_path), read_sentiment(spark, reviews_path)
    )
    path = f"{output_dir}/{FOLDER}"
    publish(metrics, path, single_file)
    return read_published(spark, path)


def genre_metrics_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export genre metrics from the archived deliveries."""
    with temporary_folder(spark, "deliveries") as staging_dir:
        return run(
            spark,
            *restore_both(spark, data_dir, staging_dir),
            output_dir or scratch_folder(spark, "export"),
        )


def stored_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre metrics from the stored catalogue and review tables, ignoring NaN so every mean is usable."""
    apps, reviews = read_tables(spark, data_dir, "apps", "app_reviews")
    sentiment = average_sentiment(
        well_formed_reviews(reviews).replace(float("nan"), None, "sentiment_polarity")
    )
    return compute_genre_metrics(
        clean_catalogue.clean_listings(apps), sentiment, nan_as_null=True
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        "shelflens-genre-metrics",
        run,
        ["catalogue_path", "reviews_path", "output_dir"],
        argv,
    )


if __name__ == "__main__":
    main()
