"""Base views of the crawl and review feeds, shared by the feed jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.numbers import is_finite
from shelflens.operators.cleaning import is_complete
from shelflens.operators.ordered import OrderedGroups
from shelflens.sources.schemas import LISTING_FIELDS

# An app's crawls can share a timestamp, so crawl_id breaks ties: the higher id is the later crawl.
CRAWL_ORDER = ("crawled_at", "crawl_id")


def deduplicate_reviews(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``review_id`` and the given columns, dropping redelivered duplicates.

    Redeliveries are exact copies, so a plain ``distinct`` over the projected rows removes them, mostly
    before the shuffle.
    """
    return feed.select("review_id", *columns).distinct()


def get_polarity_events(feed: DataFrame) -> DataFrame:
    """Return deduplicated reviews that have an ``app``, a ``posted_at`` and a finite ``polarity``."""
    valid_reviews = feed.dropna(subset=["app", "posted_at"]).filter(
        is_finite("sentiment_polarity")
    )
    return deduplicate_reviews(
        valid_reviews, "app", "posted_at", F.col("sentiment_polarity").alias("polarity")
    )


def is_listed() -> Column:
    """Return a predicate for crawls that found the app with a complete listing."""
    return ~F.col("removed") & is_complete(LISTING_FIELDS)


def latest_crawl(*columns: Column | str) -> Column:
    """Return an aggregate of the latest crawl's timestamp, id and given columns, regardless of arrival order."""
    return F.max(F.struct(*CRAWL_ORDER, *columns))


def detect_value_changes(
    crawls: DataFrame, value_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Return crawls whose non-null ``value_col`` differs from the app's previous non-null value.

    ``output_cols`` names the columns for the old and new values. A redelivered crawl sorts next to its
    original and has the same value, so it never counts as a change.
    """
    valid_crawls = crawls.select("crawl_id", "app", "crawled_at", value_col).dropna()
    with_previous = (
        OrderedGroups.of(valid_crawls, ["app"], CRAWL_ORDER)
        .with_last_before(previous=F.col(value_col))
        .rows()
    )
    old_col, new_col = output_cols
    return with_previous.filter(F.col(value_col) != F.col("previous")).select(
        "crawl_id",
        "app",
        "crawled_at",
        F.col("previous").alias(old_col),
        F.col(value_col).alias(new_col),
    )
