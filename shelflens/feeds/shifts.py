"""Single change point detection for sustained shifts in an app's review sentiment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.feeds.events import get_polarity_events
from shelflens.operators.ranking import top_per_group
from shelflens.sources.tables import read_table


def _candidate_change_points(feed: DataFrame) -> DataFrame:
    """Compute each app's review count and mean polarity before each review day and from that day onward.

    ``spread`` is the standard deviation of the app's polarity across both segments.
    Reviews are pre-aggregated by day, so each app's window partition has at most one row per calendar day.
    """
    daily_totals = (
        get_polarity_events(feed)
        .filter(F.col("polarity").between(-1, 1))
        .groupBy("app", F.to_date("posted_at").alias("shift_day"))
        .agg(
            F.expr("count(*) AS count"),
            F.expr("sum(polarity) AS total"),
            F.expr("sum(pow(polarity, 2)) AS squares"),
        )
    )
    app_window = Window.partitionBy("app")
    preceding_window = app_window.orderBy("shift_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    count, total, sum_of_squares = (
        F.sum(name).over(app_window) for name in ("count", "total", "squares")
    )
    count_before, total_before = (
        F.sum(name).over(preceding_window) for name in ("count", "total")
    )
    return daily_totals.select(
        "app",
        "shift_day",
        count_before.alias("before_count"),
        (total_before / count_before).alias("before_polarity"),
        (count - count_before).alias("after_count"),
        ((total - total_before) / (count - count_before)).alias("after_polarity"),
        F.sqrt(sum_of_squares / count - F.pow(total / count, 2)).alias("spread"),
    )


def detect_sentiment_shifts(
    feed: DataFrame, min_reviews: int = 10, min_change: float = 0.1, min_z: float = 3.0
) -> DataFrame:
    """Return the first day of each app's sentiment shift, if any, with the mean polarity before and after.

    Among days with at least ``min_reviews`` on both sides and means at least ``min_change`` apart, select the
    highest absolute ``z_score``. ``min_z`` is stricter than for a single test to allow for multiple comparisons.
    """
    change = F.col("after_polarity") - F.col("before_polarity")
    candidates = (
        _candidate_change_points(feed)
        .filter(
            (F.least("before_count", "after_count") >= min_reviews)
            & (F.abs(change) >= min_change)
        )
        .withColumn(
            "z_score",
            F.try_divide(
                change, F.expr("spread * sqrt(1 / before_count + 1 / after_count)")
            ),
        )
        .filter(F.abs("z_score") >= min_z)
    )
    abs_z_score = F.round(F.abs("z_score"), 9)
    return top_per_group(
        candidates, ["app"], [abs_z_score.desc(), "shift_day"], 1
    ).drop("spread", "place")


def sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps with a sustained shift in review sentiment and the date of each shift."""
    return detect_sentiment_shifts(read_table(spark, data_dir, "review_feed"))
