"""Review sentiment by app version and around version and price changes.

These analyses avoid a many-to-many join between reviews and crawls, which would cause a row explosion for
popular apps. Instead, both event types are unioned into one timeline per app and scanned in order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.feeds.events import get_polarity_events, detect_value_changes
from shelflens.feeds.history import find_price_changes
from shelflens.functions.times import interval_literal, period_number
from shelflens.operators.ordered import OrderedGroups
from shelflens.operators.skew import materialize_if_needed
from shelflens.sources.tables import read_tables


def _app_events(crawls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union the ``app`` column of both feeds as a cheap input for detecting skewed keys."""
    return crawls.select("app").union(reviews.select("app"))


def average_by_version(crawls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate reviews by app and the version in its latest crawl as of each review's posting time.

    The version is null before the first crawl, or if the latest crawl shows the app as removed or has no version.
    """
    crawl_events = crawls.filter("app IS NOT NULL").selectExpr(
        "app",
        "crawled_at AS time",
        "false AS is_review",
        "crawl_id",
        "struct(if(removed, NULL, current_ver) AS version) AS sighting",
    )
    review_events = get_polarity_events(reviews).selectExpr(
        "app", "posted_at AS time", "true AS is_review", "polarity"
    )
    timeline = OrderedGroups.of(
        crawl_events.unionByName(review_events, allowMissingColumns=True),
        by=["app"],
        order=["time", "is_review", "crawl_id"],
        counted_in=_app_events(crawls, reviews),
    )
    return (
        timeline.with_last_before(listed=F.col("sighting"))
        .rows()
        .filter("is_review")
        .groupBy("app", "listed.version")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("polarity").alias("average_polarity"),
            F.min("time").alias("first_posted_at"),
            F.max("time").alias("last_posted_at"),
        )
    )


def compare_sentiment_around_changes(
    changes: DataFrame, reviews: DataFrame, span: timedelta = timedelta(days=14)
) -> DataFrame:
    """Compute the app's review count and mean polarity in the ``span`` before and after each change.

    Time is split into buckets of length ``span``, so each interval covers the tail of one bucket and the head
    of the next. Each change emits three boundary markers, one span apart, and each marker gets the running
    totals before and after it within its bucket. The cost is that of a sort regardless of how much the
    intervals overlap, and totals are never subtracted.
    """
    changes = materialize_if_needed(changes)
    markers = changes.select(
        "*", F.explode(F.lit([-1, 0, 1])).alias("mark"), F.lit(False).alias("is_review")
    )
    markers = markers.withColumn(
        "time", F.col("crawled_at") + interval_literal(span) * F.col("mark")
    )
    review_events = get_polarity_events(reviews).selectExpr(
        "app", "posted_at AS time", "true AS is_review", "polarity"
    )

    review_indicator = F.col("is_review").cast("long")
    polarity = F.col("polarity")
    buckets = OrderedGroups.of(
        markers.unionByName(review_events, allowMissingColumns=True).withColumn(
            "block", period_number("time", span)
        ),
        by=["app", "block"],
        order=["time", "is_review"],
        counted_in=_app_events(markers, reviews),
    )
    running_totals = (
        buckets.with_total_before(head_count=review_indicator, head_sum=polarity)
        .reversed()
        .with_total_before(tail_count=review_indicator, tail_sum=polarity)
        .rows()
    )

    metrics = []
    for side, start in (("before", -1), ("after", 0)):
        count, total = (
            F.expr(
                f"sum(CASE mark WHEN {start} THEN tail_{stat} WHEN {start + 1} THEN head_{stat} END)"
            )
            for stat in ("count", "sum")
        )
        metrics += [
            count.alias(f"{side}_count"),
            F.try_divide(total, count).alias(f"{side}_polarity"),
        ]
    return (
        running_totals.filter("NOT is_review").groupBy(*changes.columns).agg(*metrics)
    )


def sentiment_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each review to the app version listed when it was posted, and average per version."""
    return average_by_version(*read_tables(spark, data_dir, "app_feed", "review_feed"))


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review volume and sentiment in the two weeks before and after each new version appears."""
    crawls, reviews = read_tables(spark, data_dir, "app_feed", "review_feed")
    releases = detect_value_changes(
        crawls.filter("NOT removed"), "current_ver", ["old_version", "new_version"]
    )
    return compare_sentiment_around_changes(releases, reviews)


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review volume and sentiment in the two weeks before and after each app price change."""
    crawls, reviews = read_tables(spark, data_dir, "app_feed", "review_feed")
    return compare_sentiment_around_changes(find_price_changes(crawls), reviews)
