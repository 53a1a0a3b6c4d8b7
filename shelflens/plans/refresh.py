"""Run all five standard jobs as a single resumable pipeline.

An output is complete once its folder contains a completion marker named after the input fingerprint. The
marker is written last and is deleted when the folder is overwritten, so partial or stale outputs are never
treated as complete. The previous manifest is invalidated before any output is overwritten.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.cli import run_job
from shelflens.operators.cleaning import drop_incomplete, parse_numbers
from shelflens.operators.skew import materialize_if_needed
from shelflens.parallel import run_concurrently
from shelflens.plans import (
    best_apps,
    catalogue_sentiment,
    clean_catalogue,
    genre_metrics,
)
from shelflens.plans.catalogue_sentiment import attach_sentiment
from shelflens.reviews.scores import average_all_and_accepted
from shelflens.sources.csv_files import read_csv
from shelflens.sources.deliveries import restore_both
from shelflens.sources.schemas import RAW_LISTING, RAW_REVIEW
from shelflens.sources.tables import empty_table, read_published, table_path
from shelflens.storage.folders import (
    exists,
    input_fingerprint,
    scratch_folder,
    temporary_folder,
    write_once,
)
from shelflens.storage.sinks import publish, write_parquet

REPORT_FOLDER = "average_sentiment"
CATALOGUE_FOLDER = "clean_catalogue"
MANIFEST_FOLDER = "manifest"
WORK_FOLDER = "refresh_averages"

_CATALOGUE_OUTPUTS = (best_apps.FOLDER, CATALOGUE_FOLDER)
_OUTPUTS = (
    *_CATALOGUE_OUTPUTS,
    REPORT_FOLDER,
    catalogue_sentiment.FOLDER,
    genre_metrics.FOLDER,
    MANIFEST_FOLDER,
)
_MANIFEST_SCHEMA = "job string, row_count bigint, key_count bigint"


def _completion_marker(input_version: str, single_file: bool = False) -> str:
    return f"_FINISHED-{input_version}-{'single' if single_file else 'parallel'}"


def _all_finished(
    spark: SparkSession, output_dir: str, folders: Sequence[str], marker: str
) -> bool:
    return all(exists(spark, f"{output_dir}/{folder}/{marker}") for folder in folders)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the manifest of the last completed refresh. It is empty while another refresh is in progress."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{output_dir}/{MANIFEST_FOLDER}"
    )


def _invalidate_manifest(spark: SparkSession, path: str) -> None:
    """Overwrite any existing manifest with an empty one that has no ``_SUCCESS`` marker."""
    if exists(spark, path):
        writer = empty_table(spark, _MANIFEST_SCHEMA).write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path, "overwrite", "job")


def _manifest_row(job: str, df: DataFrame, key: str) -> DataFrame:
    counts = F.count("*").alias("row_count"), F.count_distinct(key).alias("key_count")
    return df.select(F.lit(job).alias("job"), *counts)


def run(
    spark: SparkSession,
    catalogue_path: str,
    reviews_path: str,
    output_dir: str,
    single_file: bool = False,
    input_version: str | None = None,
) -> DataFrame:
    """Refresh all five standard outputs and return a manifest of their row and distinct key counts.

    Skips outputs that are already complete for ``input_version``, which defaults to a fingerprint of the
    input files. Both inputs are parsed once, the catalogue is cleaned once, and independent jobs run
    concurrently.
    """
    marker = _completion_marker(
        input_version or input_fingerprint(spark, [catalogue_path, reviews_path]),
        single_file,
    )
    if _all_finished(spark, output_dir, _OUTPUTS, marker):
        return read_manifest(spark, output_dir)
    _invalidate_manifest(spark, f"{output_dir}/{MANIFEST_FOLDER}")

    def ensure_written(folder: str, write: Callable[[str], object]) -> str:
        return write_once(spark, f"{output_dir}/{folder}", write, marker)

    def ensure_published(folder: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return read_published(
            spark,
            ensure_written(folder, lambda path: publish(compute(), path, single_file)),
        )

    def run_catalogue_jobs() -> list:
        listings = drop_incomplete(read_csv(spark, catalogue_path, RAW_LISTING))
        with temporary_folder(spark, "listings") as folder:
            if not _all_finished(spark, output_dir, _CATALOGUE_OUTPUTS, marker):
                listings = materialize_if_needed(listings, folder)
            rated = parse_numbers(listings, ["rating"])
            return run_concurrently(
                spark,
                lambda: ensure_written(
                    best_apps.FOLDER,
                    lambda path: best_apps.write_export(rated, path, single_file),
                ),
                lambda: ensure_published(
                    CATALOGUE_FOLDER, lambda: clean_catalogue.clean_listings(listings)
                ),
            )

    def write_review_averages(path: str) -> None:
        write_parquet(
            average_all_and_accepted(read_csv(spark, reviews_path, RAW_REVIEW)),
            path,
            compression=None,
        )

    averages_path, (best_apps_path, catalogue) = run_concurrently(
        spark,
        lambda: ensure_written(WORK_FOLDER, write_review_averages),
        run_catalogue_jobs,
    )
    averages = spark.read.parquet(averages_path)
    sentiment = averages.filter("any_accepted").selectExpr(
        "app", "of_accepted AS average_sentiment_polarity"
    )
    report, joined, metrics = run_concurrently(
        spark,
        lambda: ensure_published(
            REPORT_FOLDER,
            lambda: averages.selectExpr("app", "of_all AS average_sentiment_polarity"),
        ),
        lambda: ensure_published(
            catalogue_sentiment.FOLDER, lambda: attach_sentiment(catalogue, sentiment)
        ),
        lambda: ensure_published(
            genre_metrics.FOLDER,
            lambda: genre_metrics.compute_genre_metrics(catalogue, sentiment),
        ),
    )

    manifest_rows = [
        _manifest_row("average_sentiment_report", report, "app"),
        _manifest_row(
            "best_apps_export", best_apps.read_export(spark, best_apps_path), "app"
        ),
        _manifest_row("clean_catalogue", catalogue, "app"),
        _manifest_row("catalogue_sentiment_export", joined, "app"),
        _manifest_row("genre_metrics_export", metrics, "genre"),
    ]
    manifest = reduce(DataFrame.unionByName, manifest_rows)
    ensure_written(
        MANIFEST_FOLDER, lambda path: write_parquet(manifest, path, single_file=True)
    )
    return read_manifest(spark, output_dir)


def refresh_all_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the five standard outputs from the archived deliveries and return their manifest."""
    # The restored files are recreated on every run, so fingerprint the archive to detect input changes.
    version = input_fingerprint(
        spark,
        [table_path(data_dir, name) for name in ("app_csv_lines", "review_csv_lines")],
    )
    if output_dir and _all_finished(
        spark, output_dir, _OUTPUTS, _completion_marker(version)
    ):
        return read_manifest(spark, output_dir)
    with temporary_folder(spark, "deliveries") as staging_dir:
        input_paths = restore_both(spark, data_dir, staging_dir)
        return run(
            spark,
            *input_paths,
            output_dir or scratch_folder(spark, "refresh"),
            input_version=version,
        )


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        "shelflens-refresh", run, ["catalogue_path", "reviews_path", "output_dir"], argv
    )


if __name__ == "__main__":
    main()
