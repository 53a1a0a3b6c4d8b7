"""Approximate distinct counts of apps and review texts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import app_genre_sets
from shelflens.feeds.events import deduplicate_reviews
from shelflens.functions.text import has_text
from shelflens.sources.tables import read_table, read_tables
from shelflens.storage.folders import output_folder
from shelflens.storage.sinks import write_parquet

# 2^14 registers take at most 16 KiB and give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def _hash_text(text_column: str) -> Column:
    """Hash a text column into ``hash`` for sketching, since a sketch of the raw text would skip empty strings.

    The explode prevents Spark from inlining the hash into the aggregate, which may have to sort its entire input.
    """
    return F.explode(F.array(F.xxhash64(text_column))).alias("hash")


def _build_hll_sketch() -> Column:
    return F.hll_sketch_agg("hash", _REGISTER_BITS)


def _estimate_distinct(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def estimate_genre_variety(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each genre's reviews with text and their distinct apps, and estimate their distinct texts.

    One sketch is built per app and merged into each of its genres, so individual reviews are never joined or
    shuffled. Pre-aggregating to one row per app also makes the app count exact.
    """
    app_sketches = (
        reviews.filter(has_text("translated_review"))
        .select("app", _hash_text("translated_review"))
        .groupBy("app")
        .agg(F.count("*").alias("reviews"), _build_hll_sketch().alias("texts"))
    )
    return (
        app_sketches.join(app_genre_sets(apps), "app")
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.count("*").alias("app_estimate"),
            _estimate_distinct("texts").alias("text_estimate"),
        )
    )


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Return the deduplicated review count and an ``apps`` sketch for each posting day."""
    reviews = deduplicate_reviews(
        feed, "app", F.to_date("posted_at").alias("posted_day")
    ).dropna()
    app_hashes = reviews.select("posted_day", _hash_text("app"))
    return app_hashes.groupBy("posted_day").agg(
        F.count("*").alias("review_count"), _build_hll_sketch().alias("apps")
    )


def estimate_periods(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into review counts and distinct app estimates by day, week (from Monday) and month."""
    periods_expr = "stack(3, 'day', posted_day, 'week', trunc(posted_day, 'week'), 'month', trunc(posted_day, 'month'))"
    return (
        daily_sketches.selectExpr(
            f"{periods_expr} AS (grain, period_start)", "review_count", "apps"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("review_count").alias("review_count"),
            _estimate_distinct("apps").alias("app_estimate"),
        )
    )


def approx_genre_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewed apps and distinct review texts per genre."""
    return estimate_genre_variety(*read_tables(spark, data_dir, "apps", "app_reviews"))


def approx_reviewed_apps_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct apps reviewed per day, week and month."""
    daily_sketches = build_daily_sketches(read_table(spark, data_dir, "review_feed"))
    path = output_folder(spark, output_dir, "daily_app_sketches")
    write_parquet(daily_sketches, path)
    return estimate_periods(spark.read.schema(daily_sketches.schema).parquet(path))
