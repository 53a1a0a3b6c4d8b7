"""Export the top-rated listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import HIGH_RATING_THRESHOLD
from shelflens.cli import run_job
from shelflens.operators.cleaning import drop_incomplete
from shelflens.operators.ranking import sort_balanced
from shelflens.sources.csv_files import read_csv
from shelflens.sources.deliveries import restore_catalogue
from shelflens.sources.schemas import RATED_LISTING
from shelflens.storage.folders import scratch_folder, temporary_folder
from shelflens.storage.sinks import EXPORT_CSV_OPTIONS, write_delimited

# Downstream consumers depend on this folder name and header.
FOLDER = "best_apps"
HEADER = (
    "App",
    "Category",
    "Rating",
    "Reviews",
    "Size",
    "Installs",
    "Type",
    "Price",
    "ContentRating",
    "Genres",
    "LastUpdated",
    "CurrentVer",
    "AndroidVer",
)


def select_top_rated(
    listings: DataFrame, min_rating: float = HIGH_RATING_THRESHOLD
) -> DataFrame:
    """Return the complete listings whose ``rating`` (a double) is at least ``min_rating``, highest first.

    Spark treats NaN as greater than any threshold, so unrated apps are removed by the completeness check.
    """
    top_rated = drop_incomplete(listings).filter(F.col("rating") >= min_rating)
    return sort_balanced(top_rated, [F.desc("rating"), "app"])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export, using the lowercased header as column names."""
    df = spark.read.options(**EXPORT_CSV_OPTIONS).csv(path, RATED_LISTING)
    return df.toDF(*(name.lower() for name in HEADER))


def write_export(listings: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the top-rated listings with the export header. ``rating`` must be a double."""
    write_delimited(select_top_rated(listings).toDF(*HEADER), path, single_file)


def run(
    spark: SparkSession, catalogue_path: str, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the complete listings rated 4.0 or more, highest first, as CSV delimited by the section sign.

    Duplicate listings are kept, and every field except the rating keeps its raw text. Returns the written rows.
    """
    path = f"{output_dir}/{FOLDER}"
    write_export(read_csv(spark, catalogue_path, RATED_LISTING), path, single_file)
    return read_export(spark, path)


def best_apps_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the top-rated listings from the archived catalogue deliveries."""
    with temporary_folder(spark, "deliveries") as staging_dir:
        return run(
            spark,
            restore_catalogue(spark, data_dir, staging_dir),
            output_dir or scratch_folder(spark, "export"),
        )


def main(argv: Sequence[str] | None = None) -> None:
    run_job("shelflens-best-apps", run, ["catalogue_path", "output_dir"], argv)


if __name__ == "__main__":
    main()
