"""Review table maintenance: purge the reviews of removed apps and compact small files.

The table is plain Parquet partitioned by posting month. Purged reviews must not remain in any older file, so
partitions are overwritten in place. The retained reviews are first staged together with the maintenance plan, and
a partition is only rewritten once staging is marked complete. An interrupted rewrite can be retried from staging.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens import settings
from shelflens.feeds.events import latest_crawl
from shelflens.functions.arrays import array_literal
from shelflens.operators.skew import skew_join
from shelflens.sources.schemas import FEED_REVIEW
from shelflens.sources.tables import empty_table, read_table
from shelflens.storage.batch_log import BatchLog
from shelflens.storage.folders import (
    exists,
    list_files,
    materialize,
    output_folder,
    remove_owned_path,
    write_once,
)
from shelflens.storage.sinks import write_parquet

TARGET_FILE_BYTES = 128 * 1024 * 1024
MONTH, UNDATED = "posted_month", "undated"

_STORED_SCHEMA = StructType(list(FEED_REVIEW)).add(MONTH, "string")
_REPORT_SCHEMA = (
    f"{MONTH} string, erased_count bigint, files_before bigint, files_after bigint, bytes_before bigint, "
    "bytes_after bigint, target_bytes bigint, rewritten boolean"
)


def store_by_weekly_load(feed: DataFrame, path: str) -> None:
    """Write deduplicated reviews in a weekly-load layout: partitioned by posting month, with files per arrival week."""
    arrival_week = F.unix_date(F.trunc(F.to_date("received_at"), "week"))
    weeks = sorted(
        row[0] for row in feed.select(arrival_week).distinct().collect()
    ) or [0]
    tasks_per_week = math.ceil(
        settings.shuffle_partitions(feed.sparkSession) / len(weeks)
    )
    task_offset = (
        F.array_position(array_literal(weeks, "int"), arrival_week) - 1
    ) * tasks_per_week
    with_task_id = feed.withColumn(
        "task",
        (task_offset + F.pmod(F.xxhash64("review_id"), F.lit(tasks_per_week))).cast(
            "int"
        ),
    )
    reviews = (
        with_task_id.distinct()
        .repartitionById(len(weeks) * tasks_per_week, "task")
        .drop("task")
    )
    month = F.coalesce(F.date_format(F.to_date("posted_at"), "yyyy-MM"), F.lit(UNDATED))
    write_parquet(reviews.withColumn(MONTH, month), path, [MONTH])


def find_removed_apps(crawls: DataFrame) -> DataFrame:
    """Return the apps marked as removed in their latest crawl."""
    latest_crawls = (
        crawls.filter("app IS NOT NULL")
        .groupBy("app")
        .agg(latest_crawl("removed").alias("crawl"))
    )
    return latest_crawls.filter("crawl.removed").select("app")


class ReviewStore:
    """The ``reviews`` table and its maintenance ``reports``, which have one row per month and run."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.path = f"{base_dir}/reviews"
        self._staging = f"{base_dir}/staging"
        self.reports = BatchLog(spark, f"{base_dir}/maintenance_report", _REPORT_SCHEMA)

    def read(self) -> DataFrame:
        """Read the stored reviews, including the month partition column."""
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.path)

    def maintain(
        self, removed_apps: DataFrame, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Purge the reviews of ``removed_apps`` and compact small files, skipping partitions that need neither."""
        if exists(self.spark, f"{self._staging}/{self._staged_marker()}"):
            self._carry_out(self.spark.read.parquet(f"{self._staging}/plan"))
        removed_apps = materialize(removed_apps.select("app").distinct())
        plan = materialize(self._plan(removed_apps, target_bytes))
        months_to_rewrite = [row[MONTH] for row in plan.filter("rewritten").collect()]

        def write_staging(staging_dir: str) -> None:
            retained_reviews = skew_join(
                self.read().filter(F.col(MONTH).isin(months_to_rewrite)),
                removed_apps,
                ["app"],
                "left_anti",
            )
            write_parquet(retained_reviews, f"{staging_dir}/reviews", compression=None)
            write_parquet(plan, f"{staging_dir}/plan", compression=None)

        owns_staging = bool(months_to_rewrite) and not exists(self.spark, self._staging)
        if months_to_rewrite:
            write_once(self.spark, self._staging, write_staging, self._staged_marker())
        self._carry_out(plan)
        if owns_staging:
            remove_owned_path(self.spark, self._staging)

    def _staged_marker(self) -> str:
        return f"_STAGED-{self.reports.next_version}"

    def _files_per_month(self) -> GroupedData:
        files = list_files(self.spark, [self.path])
        return files.groupBy(
            F.regexp_extract("path", rf"/{MONTH}=([^/]*)/[^/]*\z", 1).alias(MONTH)
        )

    def _plan(self, removed_apps: DataFrame, target_bytes: int) -> DataFrame:
        """Return each partition's file statistics, review and purge counts, and whether it must be ``rewritten``."""
        flagged_reviews = skew_join(
            self.read().select("app", MONTH),
            removed_apps.withColumn("gone", F.lit(True)),
            ["app"],
            "left",
        )
        review_counts = flagged_reviews.groupBy(MONTH).agg(
            F.count("*").alias("review_count"), F.count("gone").alias("erased_count")
        )
        file_stats = self._files_per_month().agg(
            F.count("*").alias("files_before"),
            F.sum("length").alias("bytes_before"),
            F.lit(target_bytes).cast("long").alias("target_bytes"),
            F.count_if(F.col("length") <= target_bytes / 2).alias("small_files"),
        )
        # Compacted files shrink and may still count as small, so don't recompact partitions unchanged since the last run.
        join_keys = [MONTH, "files_before", "bytes_before", "target_bytes"]
        last_run_stats = self.reports.read_last().selectExpr(
            MONTH, "files_after", "bytes_after", "target_bytes", "true"
        )
        needs_compaction = "settled IS NULL AND small_files > 1 AND ceil(bytes_before / target_bytes) < files_before"
        return (
            file_stats.join(review_counts, MONTH, "left")
            .fillna(0, ["review_count", "erased_count"])
            .join(last_run_stats.toDF(*join_keys, "settled"), join_keys, "left")
            .withColumn("rewritten", F.expr(f"erased_count > 0 OR {needs_compaction}"))
        )

    def _carry_out(self, plan: DataFrame) -> None:
        """Overwrite the planned partitions with their staged reviews and commit the report."""
        partitions = plan.filter("rewritten").collect()
        self._rewrite(
            [
                partition
                for partition in partitions
                if partition.erased_count < partition.review_count
            ]
        )
        for partition in partitions:
            if partition.erased_count == partition.review_count:
                write_parquet(
                    empty_table(self.spark, FEED_REVIEW),
                    f"{self.path}/{MONTH}={partition[MONTH]}",
                )
        stats_after = self._files_per_month().agg(
            F.count("*").alias("files_after"), F.sum("length").alias("bytes_after")
        )
        self.reports.append(self.reports.next_version, plan.join(stats_after, MONTH))
        self.reports.fold()

    def _rewrite(self, partitions: list[Row]) -> None:
        """Rewrite each partition into the fewest files that fit the target size, using one task per file."""
        if not partitions:
            return
        retained_bytes = (
            partition.bytes_before
            * (1 - partition.erased_count / partition.review_count)
            for partition in partitions
        )
        file_counts = [
            math.ceil(size / partition.target_bytes)
            for size, partition in zip(retained_bytes, partitions)
        ]
        month_index = (
            F.array_position(
                array_literal([partition[MONTH] for partition in partitions], "string"),
                F.col(MONTH),
            )
            - 1
        )
        task_offset, task_count = (
            F.get(array_literal(values, "int"), month_index)
            for values in (accumulate(file_counts, initial=0), file_counts)
        )
        staged = self.spark.read.schema(_STORED_SCHEMA).parquet(
            f"{self._staging}/reviews"
        )
        repartitioned = staged.repartitionById(
            sum(file_counts),
            (task_offset + F.pmod(F.xxhash64("review_id"), task_count)).cast("int"),
        )
        write_parquet(
            repartitioned.sortWithinPartitions(MONTH, "app"),
            self.path,
            [MONTH],
            keep_other_partitions=True,
        )


def review_store_maintenance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Store the review feed, then purge the reviews of removed apps and compact small files."""
    store = ReviewStore(spark, output_folder(spark, output_dir, "review_store"))
    write_once(
        spark,
        store.path,
        lambda path: store_by_weekly_load(
            read_table(spark, data_dir, "review_feed"), path
        ),
    )
    store.maintain(
        find_removed_apps(read_table(spark, data_dir, "app_feed")), target_bytes
    )
    return store.read().drop(MONTH)
