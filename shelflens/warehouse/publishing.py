"""Audit catalogue deliveries and publish those that pass as new versions.

A run first commits the audit of any new files, which fixes their results and version numbers. It then writes the
quarantined rows and the catalogue rows, in one commit each. If a run finds an audit without these commits, it
completes them, so an interruption can never cause a file to be published twice or partially.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.csv_line import with_fields
from shelflens.ingest.delivery_checks import (
    EXPECTED_HEADER,
    normalise_header,
    header_status,
    with_header,
)
from shelflens.operators.ordered import OrderedGroups
from shelflens.operators.ranking import global_position, slice_in_order
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.deliveries import arrival_order, arrival_times, is_record
from shelflens.sources.schemas import LISTING_FIELDS
from shelflens.sources.tables import read_tables
from shelflens.storage.batch_log import BatchLog
from shelflens.storage.folders import materialize, output_folder

MIN_VALID_PERCENT = 95

_AUDIT_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, header array<string>, header_status string, record_count bigint, "
    "sound_count bigint, passed boolean, reason string, version bigint"
)
_QUARANTINE_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, line_text string, reason string"
)
_CATALOGUE_SCHEMA = f"line_id bigint, file_name string, from_version bigint, {' string, '.join(LISTING_FIELDS)} string"


def _is_valid_record() -> Column:
    """Check that ``fields`` has exactly as many values as a listing and that none is empty."""
    return (F.size("fields") == len(LISTING_FIELDS)) & ~F.array_contains("fields", "")


def audit_files(
    lines: DataFrame, receipts: DataFrame, min_valid_percent: int = MIN_VALID_PERCENT
) -> DataFrame:
    """Return each file's last chunk arrival time, header, record counts and audit result (``passed``, ``reason``)."""
    record_counts = (
        with_fields(lines, "line_text")
        .groupBy("file_name")
        .agg(
            F.count_if(is_record()).alias("record_count"),
            F.count_if(is_record() & _is_valid_record()).alias("sound_count"),
        )
    )
    failure_reason = (
        F.when(F.col("header_status") == "different", "unexpected_header")
        .when(F.col("record_count") == 0, "no_records")
        .when(
            100 * F.col("sound_count") < min_valid_percent * F.col("record_count"),
            "too_few_sound_records",
        )
    )
    return (
        with_header(record_counts, lines)
        .join(arrival_times(receipts), "file_name", "left")
        .withColumn("header_status", header_status("header"))
        .withColumns(
            {
                "passed": failure_reason.isNull(),
                "reason": F.coalesce(failure_reason, F.lit("all_checks_met")),
            }
        )
    )


class PublishedCatalogue:
    """A versioned catalogue backed by the ``audit_report``, ``quarantine`` and ``catalogue`` tables."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.audits = BatchLog(spark, f"{base_dir}/audit_report", _AUDIT_SCHEMA)
        self.quarantine = BatchLog(spark, f"{base_dir}/quarantine", _QUARANTINE_SCHEMA)
        self._catalogue = BatchLog(spark, f"{base_dir}/catalogue", _CATALOGUE_SCHEMA)

    def publish(
        self,
        lines: DataFrame,
        receipts: DataFrame,
        min_valid_percent: int = MIN_VALID_PERCENT,
    ) -> None:
        """Audit new files and publish each one that passes as the next version, in arrival order."""
        self._carry_out_last_audit(lines)
        new_lines = skew_join(
            lines, self.audits.read().select("file_name"), ["file_name"], "left_anti"
        )
        audit_results = materialize(audit_files(new_lines, receipts, min_valid_percent))
        if audit_results.isEmpty():
            return
        latest_version = self.audits.read().agg(F.max("version")).first()[0] or 0
        ordered = slice_in_order(audit_results, [F.desc("passed"), arrival_order()])
        version = F.when(F.col("passed"), latest_version + 1 + global_position(ordered))
        self.audits.append(
            self.audits.next_version, ordered.withColumn("version", version)
        )
        self._carry_out_last_audit(lines)

    def history(self) -> DataFrame:
        """Return all published records with ``from_version`` and an exclusive ``to_version`` (null if current)."""
        records = self._catalogue.read()
        app_versions = materialize_if_needed(
            records.select("app", "from_version").distinct()
        )
        timelines = OrderedGroups.of(app_versions, ["app"], ["from_version"])
        version_ranges = (
            timelines.reversed()
            .with_last_before(to_version=F.col("from_version"))
            .rows()
        )
        return skew_join(records, version_ranges, app_versions.columns).select(
            "line_id", "file_name", "from_version", "to_version", *LISTING_FIELDS
        )

    def as_of(self, version: int) -> DataFrame:
        """Return a snapshot of the listings as of the given version."""
        records = self._catalogue.read().filter(F.col("from_version") <= version)
        latest_versions = records.groupBy("app").agg(
            F.max("from_version").alias("from_version")
        )
        return skew_join(
            records, latest_versions, latest_versions.columns, "left_semi"
        ).select(*LISTING_FIELDS)

    def _carry_out_last_audit(self, lines: DataFrame) -> None:
        batch_id = self.audits.version
        if batch_id is None or self._catalogue.has(batch_id):
            return
        column_positions = F.transform(
            F.lit(EXPECTED_HEADER),
            lambda name: F.array_position(normalise_header("header"), name),
        )
        audit_results = self.audits.read_last().select(
            "file_name", "passed", "reason", "version", column_positions.alias("places")
        )
        records = skew_join(
            lines.filter(is_record()),
            audit_results,
            ["file_name"],
            counted_in=lines.select("file_name"),
        )
        records = with_fields(records, "line_text")
        is_publishable = F.col("passed") & _is_valid_record()

        quarantine_reason = F.when(F.col("passed"), "unsound_record").otherwise(
            F.col("reason")
        )
        self.quarantine.append(
            batch_id,
            records.filter(~is_publishable).withColumn("reason", quarantine_reason),
        )
        field_exprs = (
            f"get(fields, int(places[{index}]) - 1) AS {name}"
            for index, name in enumerate(LISTING_FIELDS)
        )
        self._catalogue.append(
            batch_id,
            records.filter(is_publishable).selectExpr(
                "*", "version AS from_version", *field_exprs
            ),
        )
        for table in (self.audits, self.quarantine, self._catalogue):
            table.fold()


def gated_catalogue_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each catalogue delivery, quarantine the failures and publish the rest as versions that stay queryable."""
    catalogue = PublishedCatalogue(
        spark, output_folder(spark, output_dir, "published_catalogue")
    )
    catalogue.publish(*read_tables(spark, data_dir, "app_csv_lines", "csv_receipts"))
    return catalogue.history()
