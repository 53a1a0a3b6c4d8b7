"""The best-rated apps, based on each app's latest crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.catalogue.listings import HIGH_RATING_THRESHOLD
from shelflens.feeds.events import is_listed, latest_crawl
from shelflens.functions.numbers import finite_number
from shelflens.sources.feeds import replay_feed
from shelflens.storage.folders import output_folder
from shelflens.storage.keyed_table import KeyedTable
from shelflens.streaming.runtime import apply_updates, await_all


def _open_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "app string, crawl_id bigint, crawled_at timestamp_ntz, category string, genres string, rating double"
    return KeyedTable(spark, f"{folder}/best_apps", schema, ["app"])


def start(
    crawls: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert apps whose latest crawl is complete and has a rating of at least 4.0, and delete the others.

    Each app's latest crawl is kept in the state store, so older crawls that arrive late have no effect.
    """
    rating = finite_number("rating")
    entry = F.when(
        is_listed() & (rating >= HIGH_RATING_THRESHOLD),
        F.struct("category", "genres", rating.alias("rating")),
    )
    latest_df = (
        crawls.filter("app IS NOT NULL")
        .groupBy("app")
        .agg(latest_crawl(entry.alias("entry")).alias("crawl"))
    )
    table = _open_table(crawls.sparkSession, folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.upsert(
            batch_id, batch_df.select("*", "entry.*"), delete_where="entry IS NULL"
        )

    return apply_updates(
        latest_df.select("app", "crawl.*"),
        process_batch,
        f"{folder}/checkpoint",
        interval,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored table of best-rated apps."""
    return _open_table(spark, folder).read()


def stream_best_apps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of apps rated 4.0 or higher, deleting those that fall below 4.0 or are delisted."""
    folder = output_folder(spark, output_dir, "stream_best_apps")
    await_all(start(replay_feed(spark, data_dir, "app_feed", folder), folder))
    return read(spark, folder)
