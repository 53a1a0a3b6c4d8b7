"""Per-app sentiment totals, updated incrementally from the review feed without rescanning the historical dump."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.numbers import is_finite
from shelflens.reviews.scores import polarity_per_app
from shelflens.sources.feeds import merge_exactly_once, unmerged_files, with_batch
from shelflens.sources.tables import read_table
from shelflens.storage.batch_log import BatchLog
from shelflens.storage.folders import output_folder
from shelflens.storage.keyed_table import KeyedTable

# Store sums and counts instead of the mean because they are additive across batches.
_SCHEMA = "app string, scored_count bigint, feed_count bigint, polarity_sum double"
_COUNTED_SCHEMA = "review_id bigint, app string, sentiment_polarity double"
_TOTAL_COLUMNS = ("scored_count", "feed_count", "polarity_sum")


def open_totals(reviews: DataFrame, path: str) -> KeyedTable:
    """Open the totals table, reading the ``reviews`` dump for the initial load only if the table is new."""
    table = KeyedTable(reviews.sparkSession, path, _SCHEMA, ["app"])
    table.overwrite(
        0,
        polarity_per_app(reviews)
        .filter("app IS NOT NULL")
        .selectExpr("*", "0L AS feed_count"),
    )
    return table


def add_reviews(table: KeyedTable, version: int, reviews: DataFrame) -> None:
    """Add a batch of unprocessed reviews to the per-app totals and upsert the result."""
    count = F.count("*")
    batch_totals = (
        reviews.groupBy("app")
        .agg(count, count, F.sum("sentiment_polarity"))
        .toDF("app", *_TOTAL_COLUMNS)
    )
    combined = batch_totals.unionByName(table.rows_for(batch_totals.select("app")))
    table.upsert(
        version,
        combined.groupBy("app").agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        ),
    )


def read_averages(table: KeyedTable) -> DataFrame:
    """Return each app's scored review count, how many of those came from the feed, and overall mean polarity."""
    return table.read().selectExpr(
        "app",
        "scored_count",
        "feed_count",
        "polarity_sum / scored_count AS average_sentiment_polarity",
    )


def incremental_sentiment_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the review feed into a persisted per-app sentiment table in monthly batches.

    Rerunning with the same ``output_dir`` resumes after the last completed batch.
    """
    folder = output_folder(spark, output_dir, "sentiment_totals")
    table = open_totals(read_table(spark, data_dir, "app_reviews"), folder)
    processed_log = BatchLog(spark, f"{folder}/counted_reviews", _COUNTED_SCHEMA)
    with unmerged_files(spark, data_dir, "review_feed", folder) as feed:
        scored_reviews = feed.filter(
            F.col("app").isNotNull() & is_finite("sentiment_polarity")
        )
        merge_exactly_once(
            with_batch(scored_reviews),
            "review_id",
            processed_log,
            table,
            partial(add_reviews, table),
        )
    return read_averages(table)
