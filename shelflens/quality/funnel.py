"""Trace where the genre metrics drop delivered listings, and which listings cause NaN means."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.listing import split_list
from shelflens.operators.cleaning import is_complete
from shelflens.reviews.scores import average_all_and_accepted
from shelflens.sources.deliveries import parse_records
from shelflens.sources.schemas import LISTING_FIELDS, REVIEW_FIELDS
from shelflens.sources.tables import read_tables

OUTCOMES = ("incomplete", "unreviewed", "rejected", "published")


def _count_entries_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def build_genre_funnel(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each genre's raw entries by the first step of the genre metrics that drops them.

    An entry is dropped if its listing is incomplete, its app has no reviews, or all the app's reviews are rejected
    for malformed scores. The rest are published, and the last two columns count the published entries that make
    a mean NaN. Listings without genres are grouped under a null genre.
    """
    outcome = (
        F.when(~F.col("complete"), "incomplete")
        .when(F.isnull("any_accepted"), "unreviewed")
        .when(~F.col("any_accepted"), "rejected")
        .otherwise("published")
    )
    complete = is_complete(LISTING_FIELDS)
    nan_rating = F.col("rating") == "NaN"
    return (
        listings.groupBy(
            "app", "genres", complete.alias("complete"), nan_rating.alias("nan_rating")
        )
        .count()
        .join(average_all_and_accepted(reviews), "app", "left")
        .withColumn("genre", F.explode_outer(split_list("genres")))
        .groupBy("genre")
        .agg(
            F.sum("count").alias("entry_count"),
            *(
                _count_entries_where(outcome == name).alias(f"{name}_count")
                for name in OUTCOMES
            ),
            _count_entries_where((outcome == "published") & F.col("nan_rating")).alias(
                "nan_rating_count"
            ),
            _count_entries_where(
                (outcome == "published") & F.isnan("of_accepted")
            ).alias("nan_sentiment_count"),
        )
    )


def genre_metrics_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered listings with the genre metrics, counting drops at each step and sources of NaN means."""
    catalogue, reviews = read_tables(
        spark, data_dir, "app_csv_lines", "review_csv_lines"
    )
    return build_genre_funnel(
        parse_records(catalogue, LISTING_FIELDS), parse_records(reviews, REVIEW_FIELDS)
    )
