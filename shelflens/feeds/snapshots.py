"""Month-end snapshots of genre metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.feeds.events import (
    CRAWL_ORDER,
    get_polarity_events,
    is_listed,
    latest_crawl,
)
from shelflens.functions.aggregates import pooled_mean
from shelflens.functions.listing import split_list
from shelflens.functions.numbers import finite_number
from shelflens.sources.tables import read_tables


def _month_of(timestamp_col: str) -> Column:
    return F.trunc(F.to_date(timestamp_col), "month")


def _app_states(crawls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each app's latest ``crawl`` and cumulative mean ``polarity`` for the months ``[since, until)``.

    Events are pre-aggregated by month, so each app's window partition has at most one row per calendar month.
    """
    crawl_events = crawls.filter("app IS NOT NULL").select(
        "app",
        _month_of("crawled_at").alias("since"),
        *CRAWL_ORDER,
        F.when(is_listed(), F.col("genres")).alias("genres"),
        finite_number("rating").alias("rating"),
    )
    review_events = get_polarity_events(reviews).select(
        "app", _month_of("posted_at").alias("since"), "polarity"
    )
    monthly_stats = (
        crawl_events.unionByName(review_events, allowMissingColumns=True)
        .groupBy("app", "since")
        .agg(
            latest_crawl("genres", "rating").alias("crawl"),
            F.count("polarity").alias("scored"),
            F.sum("polarity").alias("total"),
        )
    )
    app_window = Window.partitionBy("app").orderBy("since")
    return monthly_stats.select(
        "since",
        F.lead("since").over(app_window).alias("until"),
        F.max("crawl").over(app_window).alias("crawl"),
        F.try_divide(
            F.sum("total").over(app_window), F.sum("scored").over(app_window)
        ).alias("polarity"),
    )


def _all_months(crawls: DataFrame, reviews: DataFrame) -> Column:
    """Return an array of every month from the earliest to the latest crawl or review."""
    months = crawls.select(_month_of("crawled_at").alias("month")).union(
        reviews.select(_month_of("posted_at"))
    )
    return months.agg(
        F.expr("sequence(min(month), max(month), INTERVAL 1 MONTH)")
    ).scalar()


def compute_monthly_genre_metrics(crawls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute listed and reviewed app counts, mean rating and mean polarity per genre as of each month end.

    Apps are weighted equally and NaN is ignored. States are aggregated by genre and validity period before
    being exploded into months, so an app that never changes contributes only one input row per genre.
    """
    totals = (
        _app_states(crawls, reviews)
        .withColumn("genre", F.explode(F.array_distinct(split_list("crawl.genres"))))
        .groupBy("genre", "since", "until")
        .agg(
            F.count("*").alias("apps"),
            F.count("crawl.rating").alias("rated"),
            F.sum("crawl.rating").alias("rating_sum"),
            F.count("polarity").alias("reviewed"),
            F.sum("polarity").alias("polarity_sum"),
        )
    )
    return (
        totals.withColumn("months", _all_months(crawls, reviews))
        .withColumn("month", F.explode("months"))
        .filter("since <= month AND (until IS NULL OR month < until)")
        .groupBy("month", "genre")
        .agg(
            F.sum("apps").alias("app_count"),
            F.sum("reviewed").alias("reviewed_count"),
            pooled_mean("rating_sum", "rated").alias("average_rating"),
            pooled_mean("polarity_sum", "reviewed").alias("average_sentiment_polarity"),
        )
    )


def monthly_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild month-end snapshots of each genre's app count, rating and sentiment from both feeds."""
    return compute_monthly_genre_metrics(
        *read_tables(spark, data_dir, "app_feed", "review_feed")
    )
