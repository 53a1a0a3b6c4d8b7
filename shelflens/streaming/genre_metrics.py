"""The standard genre metrics, computed from the crawl and review streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.feeds.events import is_listed, latest_crawl
from shelflens.functions.exact_sums import mean_over_scales, scale_and_units
from shelflens.functions.listing import split_list
from shelflens.functions.numbers import number
from shelflens.sources.feeds import replay_feeds
from shelflens.storage.folders import materialize, output_folder, temporary_folder
from shelflens.storage.keyed_table import KeyedTable
from shelflens.streaming.runtime import (
    apply_updates,
    await_all,
    deduplicate_review_stream,
)

_ENTRY_SCHEMA = (
    "app string, genres array<string>, rating double, average_sentiment_polarity double"
)
_METRICS_SCHEMA = (
    "genre string, count bigint, average_rating double, average_sentiment_polarity double, "
    "sums array<struct<is_rating: boolean, scale: double, entries: bigint, units: decimal(38,0)>>"
)


def _open_metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/genre_metrics", _METRICS_SCHEMA, ["genre"])


def _app_states(crawls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate both streams into one state row per app, avoiding a stream-stream join that buffers every row."""
    listings = crawls.select(
        "app",
        "crawled_at",
        "crawl_id",
        F.when(is_listed(), F.col("genres")).alias("genres"),
        number("rating").alias("rating"),
    )
    events = deduplicate_review_stream(
        reviews, "app", "sentiment_polarity"
    ).unionByName(listings, allowMissingColumns=True)
    states = (
        events.filter("app IS NOT NULL")
        .groupBy("app")
        .agg(
            latest_crawl("genres", "rating").alias("crawl"),
            F.count("review_id").alias("review_count"),
            F.avg("sentiment_polarity").alias("average_sentiment_polarity"),
        )
    )
    # An app seen in only one stream has never been stored, so there is nothing to retract.
    return states.filter("review_count > 0 AND crawl.crawl_id IS NOT NULL").select(
        "app",
        split_list("crawl.genres").alias("genres"),
        "crawl.rating",
        "average_sentiment_polarity",
    )


def _signed_sums(apps: DataFrame, sign: int) -> DataFrame:
    """Return each app's contributions to its genres' sums. A negative ``sign`` produces retractions."""
    values = apps.withColumn("genre", F.explode("genres")).selectExpr(
        "genre",
        "stack(2, true, rating, false, average_sentiment_polarity) AS (is_rating, value)",
    )
    scale, units = scale_and_units(F.col("value"))
    signed_units = (units if sign > 0 else -units).alias("units")
    return values.select(
        "genre",
        "is_rating",
        scale.alias("scale"),
        F.lit(sign).alias("entries"),
        signed_units,
    )


def adjust_metrics(
    metrics: DataFrame, old_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Return the genre metrics after retracting ``old_entries`` and adding ``new_entries``.

    The sums stored with the metrics are exact, so rounding errors do not accumulate and NaNs can be retracted.
    """
    sums = (
        metrics.select("genre", F.inline("sums"))
        .unionByName(_signed_sums(new_entries, 1))
        .unionByName(_signed_sums(old_entries, -1))
        .groupBy("genre", "is_rating", "scale")
        .agg(F.sum("entries").alias("entries"), F.sum("units").alias("units"))
        .filter("entries > 0")
    )
    is_rating = F.col("is_rating")
    rating_scale, polarity_scale = (
        F.when(condition, F.col("scale")) for condition in (is_rating, ~is_rating)
    )
    return sums.groupBy("genre").agg(
        F.sum(F.when(is_rating, F.col("entries"))).alias("count"),
        mean_over_scales(rating_scale, "units", "entries").alias("average_rating"),
        mean_over_scales(polarity_scale, "units", "entries").alias(
            "average_sentiment_polarity"
        ),
        F.collect_list(F.struct(*sums.columns[1:])).alias("sums"),
    )


def start(
    crawls: DataFrame, reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain an entry for each listed app with reviews, and incrementally update the genre metrics.

    Each batch updates only the apps it contains. Metrics are committed first because they need the previous entries.
    """
    spark = crawls.sparkSession
    entries = KeyedTable(spark, f"{folder}/genre_entries", _ENTRY_SCHEMA, ["app"])
    metrics = _open_metrics_table(spark, folder)

    def process_batch(batch_id: int, apps: DataFrame) -> None:
        with temporary_folder(spark, "entries") as temp_dir:
            updates = materialize(apps, temp_dir)
            metrics.overwrite(
                batch_id,
                adjust_metrics(
                    metrics.read(), entries.rows_for(updates.select("app")), updates
                ),
            )
            entries.upsert(batch_id, updates, delete_where="genres IS NULL")

    return apply_updates(
        _app_states(crawls, reviews), process_batch, f"{folder}/checkpoint", interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored genre metrics."""
    return _open_metrics_table(spark, folder).read().drop("sums")


def stream_genre_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the count, average rating and average sentiment per genre from both feeds."""
    folder = output_folder(spark, output_dir, "stream_genre_metrics")
    await_all(start(*replay_feeds(spark, data_dir, folder), folder))
    return read(spark, folder)
