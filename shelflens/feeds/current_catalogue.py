"""Incremental upserts of crawls into the stored catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.feeds.events import CRAWL_ORDER, latest_crawl
from shelflens.operators.skew import materialize_if_needed
from shelflens.sources.feeds import iter_batches, unmerged_files, with_batch
from shelflens.sources.schemas import CRAWL, LISTING_DETAILS, LISTING_FIELDS
from shelflens.sources.tables import read_table
from shelflens.storage.folders import output_folder, temporary_folder
from shelflens.storage.keyed_table import KeyedTable

# A removed app keeps a tombstone row so that an older, late-arriving crawl cannot reinsert it.
_SCHEMA = StructType([field for field in CRAWL if field.name != "received_at"])


def open_catalogue(apps: DataFrame, path: str) -> KeyedTable:
    """Open the catalogue table, seeding it with ``apps`` if it is new."""
    table = KeyedTable(apps.sparkSession, path, _SCHEMA, ["app"])
    crawl_defaults = (
        "bigint(NULL) AS crawl_id",
        "cast(NULL AS timestamp_ntz) AS crawled_at",
        "false AS removed",
    )
    table.overwrite(0, apps.selectExpr("*", *crawl_defaults))
    return table


def get_latest_crawls_per_batch(crawls: DataFrame) -> DataFrame:
    """Return the latest crawl for each app and ``batch``."""
    return (
        crawls.filter("app IS NOT NULL")
        .groupBy("app", "batch")
        .agg(latest_crawl("removed", *LISTING_DETAILS).alias("crawl"))
        .select("app", "batch", "crawl.*")
    )


def filter_newer_crawls(table: KeyedTable, crawls: DataFrame) -> DataFrame:
    """Keep crawls newer than the app's stored crawl, if any. This excludes crawls that were already merged."""
    sort_key = F.struct(*CRAWL_ORDER)
    existing = table.rows_for(
        crawls.select("app"), among="crawl_id IS NOT NULL"
    ).select("app", sort_key.alias("stored"))
    return (
        crawls.join(existing, "app", "left")
        .filter(F.isnull("stored") | (sort_key > F.col("stored")))
        .drop("stored")
    )


def upsert_crawls(table: KeyedTable, crawls: DataFrame) -> None:
    """Upsert crawls in batches by arrival month. A crawl replaces its app's rows only if it is newer."""
    with temporary_folder(crawls.sparkSession, "crawls") as temp_dir:
        latest_crawls = materialize_if_needed(
            get_latest_crawls_per_batch(with_batch(crawls)), temp_dir
        )
        for batch in iter_batches(filter_newer_crawls(table, latest_crawls)):
            table.upsert(table.next_version, filter_newer_crawls(table, batch))


def read_catalogue(table: KeyedTable) -> DataFrame:
    """Return the current listings, each with the id of its source crawl, if any."""
    return table.read().filter("NOT removed").select(*LISTING_FIELDS, "crawl_id")


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge crawls into the stored catalogue in monthly batches, applying inserts, updates and deletes.

    A rerun with the same ``output_dir`` resumes after the last completed batch.
    """
    path = output_folder(spark, output_dir, "current_catalogue")
    table = open_catalogue(read_table(spark, data_dir, "apps"), path)
    with unmerged_files(spark, data_dir, "app_feed", path) as crawls:
        upsert_crawls(table, crawls)
    return read_catalogue(table)
