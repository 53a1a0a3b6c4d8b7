"""Incremental ingestion of CSV files from a landing directory into the standard catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelflens.plans.clean_catalogue import CLEAN_SCHEMA, clean_listings
from shelflens.sources.csv_files import read_csv, read_csv_stream
from shelflens.sources.deliveries import delivery_name, restore_files
from shelflens.sources.feeds import replay_batch_size
from shelflens.sources.schemas import LISTING_FIELDS, RAW_LISTING
from shelflens.sources.tables import read_table
from shelflens.storage.folders import output_folder, write_once
from shelflens.streaming.runtime import append_to_parquet, await_all


def start(
    listings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Clean a stream of raw listings from ``read_csv_stream`` and append them with their source file names."""
    cleaned_df = clean_listings(listings.withColumn("file_name", delivery_name()))
    return append_to_parquet(
        cleaned_df, f"{folder}/clean_catalogue", f"{folder}/checkpoint", interval
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned listings."""
    return spark.read.schema(f"file_name string, {CLEAN_SCHEMA}").parquet(
        f"{folder}/clean_catalogue"
    )


def stream_clean_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived catalogue deliveries as a file stream and write cleaned listings as gzip Parquet."""
    folder = output_folder(spark, output_dir, "stream_clean_catalogue")
    csv_lines = read_table(spark, data_dir, "app_csv_lines")
    landing_dir = write_once(
        spark,
        f"{folder}/inbox",
        lambda path: restore_files(csv_lines, LISTING_FIELDS, path, per_delivery=True),
    )
    files_per_batch = replay_batch_size(
        read_csv(spark, landing_dir, RAW_LISTING, recursiveFileLookup=True)
    )
    await_all(
        start(read_csv_stream(spark, landing_dir, RAW_LISTING, files_per_batch), folder)
    )
    return read(spark, folder)
