"""Export of reviewed listings, partitioned by genre so that each genre can be read on its own."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.skew import skew_join
from shelflens.plans.clean_catalogue import clean_listings
from shelflens.reviews.scores import average_sentiment, well_formed_reviews
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import output_folder
from shelflens.storage.sinks import write_parquet

FOLDER = "listings_by_genre"

_SCHEMA = "genre string, app string, rating double, average_sentiment_polarity double, genre_folder string"


def folder_name(genre: Column) -> Column:
    """Build a safe, distinct partition name from a slug and a hash, even for an empty, long or non-ASCII genre."""
    slug = F.left(F.regexp_replace(genre, "[^A-Za-z0-9]+", "_"), F.lit(40))
    return F.concat_ws("-", slug, F.hex(F.xxhash64(genre)))


def export_by_genre(apps: DataFrame, reviews: DataFrame, path: str) -> None:
    """Write reviewed listings exploded by genre. These are the rows that the genre metrics aggregate.

    The rebalance hint gives a small genre a single file and splits a large one across multiple tasks.
    """
    listings = clean_listings(apps).select("app", "genres", "rating")
    genre_listings = (
        skew_join(listings, average_sentiment(well_formed_reviews(reviews)), ["app"])
        .select(
            F.explode("genres").alias("genre"),
            "app",
            "rating",
            "average_sentiment_polarity",
        )
        .withColumn("genre_folder", folder_name(F.col("genre")))
    )
    write_parquet(
        genre_listings.hint("rebalance", "genre_folder"),
        path,
        partition_by=["genre_folder"],
    )


def read_genre_export(
    spark: SparkSession, path: str, genre: str | None = None
) -> DataFrame:
    """Read the export. If ``genre`` is given, only that genre's partition is scanned."""
    df = spark.read.schema(_SCHEMA).parquet(path)
    if genre is not None:
        df = df.filter(
            (F.col("genre_folder") == folder_name(F.lit(genre)))
            & (F.col("genre") == genre)
        )
    return df.drop("genre_folder")


def genre_partitioned_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export reviewed listings and their sentiment as gzip Parquet, partitioned by genre."""
    path = output_folder(spark, output_dir, FOLDER)
    export_by_genre(*read_tables(spark, data_dir, "apps", "app_reviews"), path)
    return read_genre_export(spark, path)
