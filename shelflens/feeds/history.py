"""Change history (SCD Type 2) of each app's version, price, rating and availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.feeds.events import detect_value_changes
from shelflens.functions.listing import euro_price
from shelflens.operators.ordered import OrderedGroups
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.feeds import merge_exactly_once, unmerged_files, with_batch
from shelflens.sources.tables import read_table
from shelflens.storage.batch_log import BatchLog
from shelflens.storage.folders import output_folder, temporary_folder
from shelflens.storage.keyed_table import KeyedTable

TRACKED_COLUMNS = ("removed", "current_ver", "price", "rating")

_STATE_SCHEMA = "removed boolean, current_ver string, price string, rating string"
_CRAWL_SCHEMA = (
    f"crawl_id bigint, app string, crawled_at timestamp_ntz, {_STATE_SCHEMA}"
)
_PERIOD_SCHEMA = f"app string, valid_from timestamp_ntz, valid_to timestamp_ntz, {_STATE_SCHEMA}, crawl_count bigint"


def get_crawl_states(crawls: DataFrame) -> DataFrame:
    """Return the tracked ``state`` per app and crawl time, breaking ties by the highest ``crawl_id``."""
    return crawls.groupBy("app", "crawled_at").agg(
        F.max_by(F.struct(*TRACKED_COLUMNS), "crawl_id").alias("state")
    )


def build_validity_periods(states: DataFrame) -> DataFrame:
    """Collapse consecutive identical states into one period, valid until the next period starts.

    Rows are scanned in reverse time order. A period ends wherever the next crawl has a different state,
    and that crawl's timestamp serves as both the period's ``valid_to`` and its grouping key.
    """
    is_period_end = ~F.col("state").eqNullSafe(F.col("following.state"))
    period_end = F.when(is_period_end, F.col("following.crawled_at"))
    states_with_boundaries = (
        OrderedGroups.of(states, ["app"], ["crawled_at"])
        .reversed()
        .with_last_before(following=F.struct("crawled_at", "state"))
        .with_last_before(later_end=period_end)
        .rows()
    )
    return (
        states_with_boundaries.groupBy(
            "app", "state", F.coalesce(period_end, "later_end").alias("valid_to")
        )
        .agg(F.min("crawled_at").alias("valid_from"), F.count("*").alias("crawl_count"))
        .select("app", "valid_from", "valid_to", "state.*", "crawl_count")
    )


class ListingHistory:
    """Persisted validity periods. Source crawls are retained because a late-arriving crawl can split any period."""

    def __init__(self, spark: SparkSession, folder: str):
        self.crawls = BatchLog(spark, f"{folder}/crawls", _CRAWL_SCHEMA)
        self.periods = KeyedTable(spark, f"{folder}/periods", _PERIOD_SCHEMA, ["app"])

    def merge(self, version: int, crawls: DataFrame) -> None:
        """Append new or redelivered crawls and recompute the periods of the affected apps."""
        incoming_crawls = crawls.filter("app IS NOT NULL")
        self.crawls.append(version, incoming_crawls)
        affected_crawls = skew_join(
            self.crawls.read(),
            incoming_crawls.select("app").distinct(),
            ["app"],
            "left_semi",
        )
        with temporary_folder(crawls.sparkSession, "states") as folder:
            self.periods.upsert(
                version,
                build_validity_periods(
                    materialize_if_needed(get_crawl_states(affected_crawls), folder)
                ),
            )


def find_price_changes(crawls: DataFrame) -> DataFrame:
    """Return crawls whose euro price differs from the app's previous parseable price, treating free as 0."""
    price_eur = F.when(F.col("price") == "0", 0.0).otherwise(euro_price("price"))
    priced_crawls = crawls.filter("NOT removed").withColumn("euros", price_eur)
    return detect_value_changes(
        priced_crawls, "euros", ["old_price_eur", "new_price_eur"]
    )


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a history of each app's version, price, rating and availability, with validity periods.

    Unprocessed crawls are merged incrementally in quarterly batches.
    """
    folder = output_folder(spark, output_dir, "listing_history")
    history = ListingHistory(spark, folder)
    with unmerged_files(spark, data_dir, "app_feed", folder) as feed:
        backlog = with_batch(feed.filter("app IS NOT NULL"), "quarter")
        merge_exactly_once(
            backlog, "crawl_id", history.crawls, history.periods, history.merge
        )
    return history.periods.read()


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed change in an app's euro price, including transitions between free and paid."""
    return find_price_changes(read_table(spark, data_dir, "app_feed"))
