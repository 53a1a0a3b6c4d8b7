"""Recrawl prioritisation for the listings most likely to be stale: apps reviewed since their last crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.feeds.events import deduplicate_reviews
from shelflens.functions.numbers import is_finite
from shelflens.operators.ranking import global_position, slice_in_order
from shelflens.operators.skew import skew_join
from shelflens.sources.tables import read_tables


def prioritise_recrawls(crawls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank apps for recrawling by the reviews posted since their last crawl, or by all reviews if never crawled.

    Negative reviews often follow a release or precede a removal, so apps are sorted by negative review count
    first, then by total review count.
    """
    last_crawls = crawls.groupBy("app").agg(
        F.max("crawled_at").alias("last_crawled_at")
    )
    is_negative = is_finite("sentiment_polarity") & (F.col("sentiment_polarity") < 0)
    valid_reviews = reviews.dropna(subset=["app", "posted_at"]).select(
        "review_id", "app", "posted_at", is_negative.alias("bad")
    )
    new_reviews = skew_join(valid_reviews, last_crawls, ["app"], "left").filter(
        "last_crawled_at IS NULL OR last_crawled_at < posted_at"
    )
    stale_apps = (
        deduplicate_reviews(new_reviews, "app", "last_crawled_at", "posted_at", "bad")
        .groupBy("app", "last_crawled_at")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if("bad").alias("negative_count"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )
    queue = slice_in_order(
        stale_apps, [F.desc("negative_count"), F.desc("review_count"), "app"]
    )
    return queue.select(
        (global_position(queue) + 1).alias("place"), *stale_apps.columns
    )


def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritise apps for recrawling by their negative, then total, review counts since the last crawl."""
    return prioritise_recrawls(*read_tables(spark, data_dir, "app_feed", "review_feed"))
