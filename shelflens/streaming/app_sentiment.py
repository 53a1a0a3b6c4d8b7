"""Each app's review count and average polarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.sources.feeds import replay_feed
from shelflens.storage.folders import output_folder
from shelflens.storage.keyed_table import KeyedTable
from shelflens.streaming.runtime import (
    apply_updates,
    await_all,
    deduplicate_review_stream,
)


def _open_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "app string, review_count bigint, average_sentiment_polarity double"
    return KeyedTable(spark, f"{folder}/app_sentiment", schema, ["app"])


def start(
    reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert metrics for the apps reviewed in each micro-batch. A NaN polarity makes the app's average NaN."""
    app_metrics = (
        deduplicate_review_stream(reviews, "app", "sentiment_polarity")
        .groupBy("app")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("sentiment_polarity").alias("average_sentiment_polarity"),
        )
    )
    return apply_updates(
        app_metrics,
        _open_table(reviews.sparkSession, folder).upsert,
        f"{folder}/checkpoint",
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored review count and average polarity for each app."""
    return _open_table(spark, folder).read()


def stream_app_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each app's average sentiment polarity from the review feed."""
    folder = output_folder(spark, output_dir, "stream_app_sentiment")
    await_all(start(replay_feed(spark, data_dir, "review_feed", folder), folder))
    return read(spark, folder)
