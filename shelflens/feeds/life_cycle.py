"""App growth and survival analysis based on the crawl feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.feeds.events import CRAWL_ORDER, is_listed, latest_crawl
from shelflens.functions.listing import first_list_item
from shelflens.functions.numbers import parse_count
from shelflens.operators.ranking import top_per_group
from shelflens.operators.skew import skew_join, materialize_if_needed
from shelflens.sources.tables import read_table


def find_fastest_growing_apps(
    crawls: DataFrame,
    per_category: int = 10,
    min_days: int = 14,
    prior_votes: int = 100,
) -> DataFrame:
    """Return the top apps per category by vote growth between their first and last complete crawl.

    ``daily_growth`` is the gain per day relative to the first count plus ``prior_votes``. This smoothing keeps
    an increase from one vote to five from ranking first. Each app is ranked in the category of its last crawl.
    """
    crawls_with_votes = (
        crawls.filter(is_listed())
        .withColumn("votes", parse_count("reviews"))
        .filter("votes IS NOT NULL")
    )
    growing_apps = (
        crawls_with_votes.groupBy("app")
        .agg(
            F.min(F.struct(*CRAWL_ORDER, "votes")).alias("first"),
            latest_crawl("votes", "category").alias("last"),
        )
        .select(
            first_list_item("last.category").alias("category"),
            "app",
            F.col("first.votes").alias("first_votes"),
            F.col("last.votes").alias("last_votes"),
            F.datediff("last.crawled_at", "first.crawled_at").alias("days"),
        )
        .filter(
            (F.col("days") >= min_days) & (F.col("last_votes") > F.col("first_votes"))
        )
        .withColumn(
            "daily_growth",
            F.expr(
                f"(last_votes - first_votes) / ((first_votes + {prior_votes}) * days)"
            ),
        )
    )
    top_apps = top_per_group(
        growing_apps, ["category"], [F.desc("daily_growth"), "app"], per_category
    )
    return top_apps.select("category", "place", *growing_apps.columns[1:])


def _compute_lifetimes(crawls: DataFrame) -> DataFrame:
    """Return each app's first ``category`` and ``days`` until its first removal (``gone``) or else its last crawl."""
    first_listed = F.min(F.when(is_listed(), F.struct(*CRAWL_ORDER, "category")))
    observed_apps = materialize_if_needed(
        crawls.groupBy("app")
        .agg(first_listed.alias("first"), F.max("crawled_at").alias("last_seen"))
        .selectExpr(
            "app", "first.category", "first.crawled_at AS first_seen", "last_seen"
        )
        .dropna()
    )
    removals = (
        skew_join(
            crawls.filter("removed").select("app", "crawled_at"),
            observed_apps.select("app", "first_seen"),
            ["app"],
        )
        .filter("crawled_at > first_seen")
        .groupBy("app")
        .agg(F.min("crawled_at").alias("gone_at"))
    )
    return observed_apps.join(removals, "app", "left").select(
        first_list_item("category").alias("category"),
        F.datediff(F.coalesce("gone_at", "last_seen"), "first_seen").alias("days"),
        F.isnotnull("gone_at").alias("gone"),
    )


def compute_survival_curves(crawls: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival estimates by category and days since an app's first complete crawl.

    An app that is no longer crawled is right-censored: it is at risk until its last crawl and does not count
    as removed. Each window partition has one row per day with a removal or censoring event.
    """
    event_counts = (
        _compute_lifetimes(crawls)
        .groupBy("category", "days")
        .agg(
            F.expr("count_if(gone) AS removed_count"),
            F.expr("count_if(NOT gone) AS censored_count"),
        )
    )
    category_window = Window.partitionBy("category")
    at_risk = F.sum(F.col("removed_count") + F.col("censored_count")).over(
        category_window.orderBy(F.desc("days"))
    )
    survival = F.product(1 - F.col("removed_count") / F.col("at_risk_count")).over(
        category_window.orderBy("days")
    )
    return event_counts.withColumn("at_risk_count", at_risk).withColumn(
        "survival", survival
    )


def trending_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten apps in each category by vote count growth."""
    return find_fastest_growing_apps(read_table(spark, data_dir, "app_feed"))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per category how long apps stay in the store before they are removed."""
    return compute_survival_curves(read_table(spark, data_dir, "app_feed"))
