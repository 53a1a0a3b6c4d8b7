"""Trending words in complaints, as an early indicator of emerging issues."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.feeds.events import deduplicate_reviews
from shelflens.functions.text import distinct_words
from shelflens.operators.ranking import top_per_group
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.reviews.scores import filter_complaints
from shelflens.sources.tables import read_table
from shelflens.storage.folders import materialize

# Sentinel added to every complaint to get the total count. Real words are never empty, so it cannot collide.
_ALL_WORDS_KEY = ""


def _baseline_count(weeks: int) -> Column:
    baseline_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * weeks, -7)
    )
    return F.coalesce(F.sum("count").over(baseline_window), F.lit(0))


def find_trending_words(
    feed: DataFrame, per_week: int = 5, baseline_weeks: int = 4, min_complaints: int = 5
) -> DataFrame:
    """Return the words per week whose complaint count most exceeds the count expected from preceding weeks.

    ``surprise`` is that excess in Poisson standard deviations. The baseline uses add-one smoothing to keep
    the score finite for unseen words. Each word's window partition has at most one row per calendar week.
    """
    week_start = F.trunc(F.to_date("posted_at"), "week").alias("week_start")
    word_counts = materialize(
        deduplicate_reviews(
            filter_complaints(feed).filter("posted_at IS NOT NULL"),
            week_start,
            "translated_review",
        )
        .withColumn(
            "word",
            F.explode(
                F.array_append(distinct_words("translated_review"), _ALL_WORDS_KEY)
            ),
        )
        .groupBy("week_start", "word")
        .count()
        .withColumn("before", _baseline_count(baseline_weeks))
    )
    weekly_totals = word_counts.filter(
        (F.col("word") == _ALL_WORDS_KEY) & (F.col("before") > 0)
    )
    growth = materialize_if_needed(
        weekly_totals.selectExpr("week_start", "count / (before + 1) AS growth")
    )
    trending_words = (
        skew_join(
            word_counts.filter(
                (F.col("word") != _ALL_WORDS_KEY) & (F.col("count") >= min_complaints)
            ),
            growth,
            ["week_start"],
        )
        .selectExpr(
            "week_start",
            "word",
            "count AS complaint_count",
            "(before + 1) * growth AS expected_count",
        )
        .withColumn(
            "surprise",
            F.expr("(complaint_count - expected_count) / sqrt(expected_count)"),
        )
        .filter("surprise > 0")
    )
    top_words = top_per_group(
        trending_words, ["week_start"], [F.desc("surprise"), "word"], per_week
    )
    return top_words.select("week_start", "place", *trending_words.columns[1:])


def rising_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's top five trending words in negative reviews, relative to the previous four weeks."""
    return find_trending_words(read_table(spark, data_dir, "review_feed"))
