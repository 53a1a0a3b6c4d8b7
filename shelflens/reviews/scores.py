"""Parse and aggregate review scores under two sets of validation rules.

The standard exports reject a review with any malformed score but allow NaN. The analyses validate only the
polarity and treat anything other than a finite number as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.functions.numbers import finite_number
from shelflens.operators.cleaning import drop_malformed, has_malformed, parse_numbers
from shelflens.sources.schemas import REVIEW_SCORES

LABELS = ("Positive", "Neutral", "Negative")


def well_formed_reviews(reviews: DataFrame) -> DataFrame:
    """Return the raw reviews that are valid for the standard exports, with both scores parsed as doubles."""
    return parse_numbers(drop_malformed(reviews, REVIEW_SCORES), REVIEW_SCORES)


def average_sentiment(parsed_reviews: DataFrame) -> DataFrame:
    """Compute mean polarity per app for the standard exports: null if there are no values, NaN if any is NaN."""
    return parsed_reviews.groupBy("app").agg(
        F.avg("sentiment_polarity").alias("average_sentiment_polarity")
    )


def average_all_and_accepted(reviews: DataFrame) -> DataFrame:
    """Compute each app's mean polarity for the report (``of_all``) and for the exports (``of_accepted``)."""
    flagged_reviews = parse_numbers(
        reviews.withColumn("accepted", ~has_malformed(REVIEW_SCORES)), REVIEW_SCORES
    )
    return flagged_reviews.groupBy("app").agg(
        F.expr("avg(sentiment_polarity) AS of_all"),
        F.expr("avg(sentiment_polarity) FILTER (WHERE accepted) AS of_accepted"),
        F.expr("bool_or(accepted) AS any_accepted"),
    )


def with_polarity(reviews: DataFrame) -> DataFrame:
    """Add a ``polarity`` column, a finite double or null, to the raw reviews."""
    return reviews.withColumn("polarity", finite_number("sentiment_polarity"))


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``polarity`` to the raw reviews and drop rows where it is null."""
    return with_polarity(reviews).filter("polarity IS NOT NULL")


def filter_complaints(reviews: DataFrame) -> DataFrame:
    """Return the reviews that are labelled negative and have non-null text."""
    return reviews.filter("sentiment = 'Negative' AND translated_review IS NOT NULL")


def polarity_per_app(reviews: DataFrame) -> DataFrame:
    """Aggregate scored reviews to one row per app. Join this instead of the reviews when totals are sufficient."""
    app_totals = (
        with_polarity(reviews)
        .groupBy("app")
        .agg(
            F.count("polarity").alias("scored_count"),
            F.count_if(F.col("polarity") < 0).alias("negative_count"),
            F.sum("polarity").alias("polarity_sum"),
        )
    )
    return app_totals.filter("scored_count > 0").withColumn(
        "average_polarity", F.try_divide("polarity_sum", "scored_count")
    )
