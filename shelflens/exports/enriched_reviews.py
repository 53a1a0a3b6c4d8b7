"""Reviews enriched with app attributes for review-level analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.listing import split_list
from shelflens.functions.numbers import finite_number
from shelflens.operators.cleaning import drop_incomplete
from shelflens.operators.skew import skew_join
from shelflens.reviews.scores import polarity_per_app, with_polarity
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import output_folder
from shelflens.storage.sinks import write_parquet

FOLDER = "enriched_reviews"


def enrich_reviews(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row per review with its app's genres, highest rating and mean polarity, where available.

    The two per-app aggregates are joined first, so the review text is shuffled at most once.
    """
    app_attributes = (
        drop_incomplete(apps)
        .withColumn("genre", F.explode(split_list("genres")))
        .groupBy("app")
        .agg(
            F.sort_array(F.collect_set("genre")).alias("genres"),
            F.max(finite_number("rating")).alias("rating"),
        )
    )
    app_polarity = polarity_per_app(reviews).selectExpr(
        "app", "average_polarity AS app_polarity"
    )
    review_details = with_polarity(reviews).select(
        "app", "translated_review", "sentiment", "polarity"
    )
    return skew_join(
        review_details,
        app_attributes.join(app_polarity, "app", "full"),
        ["app"],
        "left",
    )


def enriched_reviews_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every review with its app's genres, rating and average sentiment as gzip Parquet."""
    enriched = enrich_reviews(*read_tables(spark, data_dir, "apps", "app_reviews"))
    path = output_folder(spark, output_dir, FOLDER)
    write_parquet(enriched, path)
    return spark.read.schema(enriched.schema).parquet(path)
