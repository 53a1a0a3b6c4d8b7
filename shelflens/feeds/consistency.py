"""Consistency checks between consecutive crawls, to detect stale pages, misparsed fields or app name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.feeds.events import CRAWL_ORDER, is_listed
from shelflens.functions.arrays import matching_condition_names
from shelflens.functions.listing import install_count, long_form_date
from shelflens.functions.numbers import parse_count
from shelflens.operators.ordered import OrderedGroups
from shelflens.sources.tables import read_table

# The store's placeholder for a missing version.
_NO_VERSION = "NaN"


def _consistency_violations(previous: Column, current: Column) -> Column:
    """Return the names of the rules violated between two crawls. Unparseable values never cause a violation."""
    return matching_condition_names(
        {
            "votes_fell": current.votes < previous.votes,
            "installs_fell": current.installs < previous.installs,
            "update_went_back": current.updated < previous.updated,
            "version_without_update": (current.version != previous.version)
            & (current.updated == previous.updated),
        }
    )


def find_inconsistent_crawls(crawls: DataFrame) -> DataFrame:
    """Return complete crawls that are inconsistent with the app's previous complete crawl, with all their ``faults``.

    A redelivered crawl sorts next to its original and has the same values, so it is never reported.
    """
    snapshot = F.struct(
        "crawl_id",
        parse_count("reviews").alias("votes"),
        install_count("installs").alias("installs"),
        long_form_date("last_updated").alias("updated"),
        F.nullif("current_ver", F.lit(_NO_VERSION)).alias("version"),
    )
    complete_crawls = crawls.filter(is_listed()).select(
        "app", *CRAWL_ORDER, snapshot.alias("now")
    )
    crawls_by_app = OrderedGroups.of(
        complete_crawls, ["app"], CRAWL_ORDER, counted_in=crawls.select("app")
    )
    return (
        crawls_by_app.with_last_before(before=F.col("now"))
        .rows()
        .withColumn("faults", _consistency_violations(F.col("before"), F.col("now")))
        .filter(F.size("faults") > 0)
        .selectExpr(
            "crawl_id",
            "app",
            "crawled_at",
            "before.crawl_id AS previous_crawl_id",
            "faults",
        )
    )


def contradictory_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawls where votes, installs or the update date regress, or the version changes without an update."""
    return find_inconsistent_crawls(read_table(spark, data_dir, "app_feed"))
