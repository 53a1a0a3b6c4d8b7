"""Exactly-once archiving of valid reviews, with a quarantine for invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelflens.sources.feeds import replay_feed
from shelflens.sources.schemas import FEED_REVIEW, REVIEW_FIELDS
from shelflens.storage.folders import output_folder
from shelflens.streaming.runtime import append_to_parquet, await_all

# Each day is split into ID ranges of this size, so low-volume days produce few files and large ones write in parallel.
_IDS_PER_FILE = 500_000


def outcome() -> Column:
    """Return a review's first validation failure, or "archived" if valid. Null scores are valid; NaN is not."""
    return (
        F.when(F.isnull("app"), "no_app")
        .when(F.isnull("posted_at"), "no_time")
        .when(~F.col("sentiment_polarity").between(-1, 1), "bad_polarity")
        .when(~F.col("sentiment_subjectivity").between(0, 1), "bad_subjectivity")
        .otherwise("archived")
    )


def start(
    reviews: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid reviews to the archive, partitioned by posting day, and invalid ones to the quarantine.

    Duplicates of a review always have the same outcome, so each output runs as a separate query with its own
    deduplication state and exactly-once sink.
    """
    classified_reviews = reviews.withColumn("outcome", outcome())
    valid_reviews = (
        classified_reviews.filter("outcome = 'archived'")
        .dropDuplicates(["review_id"])
        .withColumn("posted_day", F.to_date("posted_at"))
        .repartition("posted_day", F.expr(f"review_id DIV {_IDS_PER_FILE}"))
    )
    invalid_reviews = classified_reviews.filter("outcome != 'archived'").dropDuplicates(
        ["review_id"]
    )
    return [
        append_to_parquet(
            valid_reviews,
            f"{folder}/archive",
            f"{folder}/checkpoint/archive",
            interval,
            "posted_day",
        ),
        append_to_parquet(
            invalid_reviews,
            f"{folder}/quarantine",
            f"{folder}/checkpoint/quarantine",
            interval,
        ),
    ]


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the union of archived and quarantined reviews."""
    reader = spark.read.schema(StructType(list(FEED_REVIEW)).add("outcome", "string"))
    columns = "review_id", "outcome", "app", "posted_at", *REVIEW_FIELDS[1:]
    archive, quarantine = (
        reader.parquet(f"{folder}/{name}").select(*columns)
        for name in ("archive", "quarantine")
    )
    return archive.union(quarantine)


def stream_review_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive streamed reviews exactly once by posting day, and quarantine invalid ones with a failure reason."""
    folder = output_folder(spark, output_dir, "stream_review_archive")
    await_all(*start(replay_feed(spark, data_dir, "review_feed", folder), folder))
    return read(spark, folder)
