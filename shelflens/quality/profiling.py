"""Data profiling for the raw catalogue and review dump."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflens.functions.listing import (
    SIZE_UNITS,
    euro_price,
    long_form_timestamp,
    size_without_unit,
)
from shelflens.functions.numbers import full_match, number, parse_long
from shelflens.operators.cleaning import drop_incomplete
from shelflens.reviews.scores import with_polarity
from shelflens.sources.tables import read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with its null, NaN placeholder and distinct counts, length range and mode.

    All statistics are derived from a single set of value counts, so the table is scanned once. Ties for
    the mode go to the smallest value.
    """
    value_counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count for every column so that the columns of an empty table still appear in the profile.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-count, value)))
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(full_match(value, "(?i)nan"), count).otherwise(0)).alias(
                "nan_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def find_values_lost_in_cleaning(apps: DataFrame) -> DataFrame:
    """Find the raw values in complete listings that the standard cleaning coerces to null or zero.

    A price of 0 is not reported, because it is the valid price for free apps.
    """
    outcomes = {
        "rating": F.when(number("rating").isNull(), "missing"),
        "reviews": F.when(parse_long("reviews").isNull(), "missing"),
        "price": F.when(
            (F.col("price") != "0") & euro_price("price", parse=number).isNull(),
            "missing",
        ),
        "last_updated": F.when(long_form_timestamp("last_updated").isNull(), "missing"),
        "app_size": F.when(
            ~F.substring("app_size", -1, 1).isin(*SIZE_UNITS), "zero"
        ).when(size_without_unit("app_size").isNull(), "missing"),
    }
    audited = drop_incomplete(apps).select(
        *(
            F.struct(F.col(name).alias("raw_value"), expr.alias("becomes")).alias(name)
            for name, expr in outcomes.items()
        )
    )
    return (
        audited.unpivot([], list(outcomes), "column_name", "fate")
        .filter("fate.becomes IS NOT NULL")
        .groupBy("column_name", "fate.raw_value", "fate.becomes")
        .agg(F.count("*").alias("row_count"))
    )


def cross_check_labels(reviews: DataFrame) -> DataFrame:
    """Count reviews and apps by raw sentiment label and polarity class, and flag whether the two agree."""
    polarity = F.col("polarity")
    polarity_class = (
        F.when(polarity.isNull(), "missing")
        .when(F.abs(polarity) > 1, "out_of_range")
        .when(polarity < 0, "negative")
        .when(polarity > 0, "positive")
        .otherwise("zero")
    )
    pair_counts = (
        with_polarity(reviews)
        .groupBy("sentiment", polarity_class.alias("polarity_class"))
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("app").alias("app_count"),
        )
    )
    expected_class = F.expr(
        "decode(sentiment, 'Positive', 'positive', 'Neutral', 'zero', 'Negative', 'negative')"
    )
    return pair_counts.withColumns(
        {
            "label_share": F.col("review_count")
            / F.sum("review_count").over(Window.partitionBy("sentiment")),
            "agrees": expected_class.eqNullSafe(F.col("polarity_class")),
        }
    )


def catalogue_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw catalogue column to assess data quality before cleaning."""
    return profile_columns(read_table(spark, data_dir, "apps"))


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that the standard cleaning silently discards, with the number of affected rows."""
    return find_values_lost_in_cleaning(read_table(spark, data_dir, "apps"))


def review_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the reviews' sentiment labels against their polarity scores."""
    return cross_check_labels(read_table(spark, data_dir, "app_reviews"))
