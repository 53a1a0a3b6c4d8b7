"""Reconcile the catalogue with the reviews on app name, their only join key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.aggregates import pooled_mean
from shelflens.operators.cleaning import is_complete
from shelflens.operators.near_names import find_nearest_names
from shelflens.reviews.scores import polarity_per_app, with_polarity
from shelflens.sources.schemas import LISTING_FIELDS
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import materialize


def count_by_name(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count listings, complete listings, reviews and scored reviews for each app name in either table."""
    listing_flags = apps.select(
        "app", F.lit(True).alias("listing"), is_complete(LISTING_FIELDS).alias("usable")
    )
    review_flags = with_polarity(reviews).selectExpr(
        "app", "false AS listing", "polarity IS NOT NULL AS usable"
    )
    return (
        listing_flags.unionByName(review_flags)
        .filter("app IS NOT NULL")
        .groupBy("app")
        .agg(
            F.expr("count_if(listing) AS listing_count"),
            F.expr("count_if(listing AND usable) AS complete_count"),
            F.expr("count_if(NOT listing) AS review_count"),
            F.expr("count_if(NOT listing AND usable) AS scored_count"),
        )
    )


def classify_coverage(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each app name's counts and coverage status: the first reason it has no sentiment, or "covered"."""
    coverage = (
        F.when(F.col("listing_count") == 0, "unlisted")
        .when(F.col("complete_count") == 0, "incomplete")
        .when(F.col("review_count") == 0, "unreviewed")
        .when(F.col("scored_count") == 0, "unscored")
        .otherwise("covered")
    )
    return count_by_name(apps, reviews).withColumn("coverage", coverage)


def match_orphans(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fuzzy-match each app name that appears only in the reviews to the closest catalogue name, if any."""
    names = materialize(
        count_by_name(apps, reviews).selectExpr(
            "app AS name", "listing_count", "review_count"
        )
    )
    matches = find_nearest_names(
        wanted=names.filter("listing_count = 0"),
        known=names.filter("listing_count > 0"),
    )
    return matches.selectExpr(
        "name AS review_app",
        "review_count",
        "candidate_count",
        "nearest AS matched_app",
        "distance",
    )


def recover_orphan_reviews(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute mean polarity with and without recovered orphan reviews for each listed app with scored reviews.

    A misspelt name is mapped to an app only if no other catalogue name is within an edit distance of 1.
    """
    exact_matches = apps.select("app", F.col("app").alias("owner")).distinct()
    fuzzy_matches = (
        match_orphans(apps, reviews)
        .filter("candidate_count = 1")
        .select("review_app", "matched_app")
    )
    is_exact_match = F.col("app") == F.col("owner")
    scored_count = F.col("scored_count")
    return (
        polarity_per_app(reviews)
        .join(exact_matches.union(fuzzy_matches), "app")
        .groupBy("owner")
        .agg(
            F.sum(F.when(is_exact_match, scored_count).otherwise(0)).alias("own_count"),
            F.sum(F.when(~is_exact_match, scored_count).otherwise(0)).alias(
                "recovered_count"
            ),
            F.max(F.when(is_exact_match, F.col("average_polarity"))).alias(
                "own_polarity"
            ),
            pooled_mean("polarity_sum", "scored_count").alias("average_polarity"),
        )
        .withColumnRenamed("owner", "app")
    )


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue and reviews by app name to find apps without sentiment and unmatched reviews."""
    return classify_coverage(*read_tables(spark, data_dir, "apps", "app_reviews"))


def orphan_review_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan reviews to listings whose app name differs by case, surrounding spaces or one character."""
    return match_orphans(*read_tables(spark, data_dir, "apps", "app_reviews"))


def reconciled_app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each listed app's sentiment, including reviews recovered from misspelt app names."""
    return recover_orphan_reviews(*read_tables(spark, data_dir, "apps", "app_reviews"))
