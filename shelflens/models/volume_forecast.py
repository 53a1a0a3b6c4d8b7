"""Forecast daily review volume per category.

A forecast is the store-wide linear trend multiplied by the category's recent share on that weekday. A single
category has too few reviews for a stable trend, and a small one has too few to estimate weekly seasonality, so
its seasonality is shrunk toward the store's.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.catalogue.listings import with_primary_category
from shelflens.feeds.events import deduplicate_reviews
from shelflens.sources.tables import read_tables
from shelflens.storage.folders import materialize

FIRST_DAY = date(2024, 6, 17)

# Half-life of the exponential decay that down-weights older days.
_HALF_LIFE_DAYS = 56
# Prior strength of the store-wide seasonality, equivalent to this many of a category's reviews per weekday.
_PRIOR_REVIEWS = 20.0
# Ridge penalty on the slope; keeps the trend flat until there are a few weeks of history.
_FLAT_PRIOR = 500.0


def daily_counts(apps: DataFrame, feed: DataFrame, first_day: date) -> DataFrame:
    """Count reviews per ``category`` and ``day``, the offset from ``first_day`` (negative for earlier dates)."""
    reviews = deduplicate_reviews(
        feed, "app", F.datediff(F.to_date("posted_at"), F.lit(first_day)).alias("day")
    )
    return (
        reviews.dropna()
        .groupBy("app", "day")
        .count()
        .join(with_primary_category(apps).select("app", "category").distinct(), "app")
        .groupBy("category", "day")
        .agg(F.sum("count").alias("count"))
    )


class _StoreVolumeModel:
    """Store-wide trend and weekly seasonality, fitted to one review total per calendar day."""

    def __init__(self, history: DataFrame):
        days, totals = np.array(
            sorted(history.groupBy("day").sum("count").collect()) or [(-1, 1)]
        ).T
        self.last_day = int(days[-1])
        weights = 0.5 ** ((self.last_day - days) / _HALF_LIFE_DAYS)
        weekdays = days % 7

        def sum_by_weekday(values: np.ndarray) -> np.ndarray:
            return np.bincount(weekdays, weights * values, minlength=7)

        # Centre the days within each weekday so that weekly seasonality does not bias the slope.
        offsets = (
            days
            - (sum_by_weekday(days) / np.maximum(sum_by_weekday(1.0), 1e-300))[weekdays]
        )
        self.slope = (
            (weights * offsets) @ totals / ((weights * offsets) @ offsets + _FLAT_PRIOR)
        )
        self.centre = np.average(days, weights=weights)
        self.level = np.average(totals, weights=weights)
        self.exposure = sum_by_weekday(self.trend(days))
        self.pattern = (sum_by_weekday(totals) + 1) / (self.exposure + 1)

    def trend(self, days: np.ndarray) -> np.ndarray:
        """Return the expected daily totals without seasonality, floored so that a declining trend stays positive."""
        return np.maximum(
            self.level + self.slope * (days - self.centre), self.level / 10
        )


def _array_lookup(values: np.ndarray, index: Column) -> Column:
    return F.get(F.lit(values.tolist()), index)


def forecast_volume(counts: DataFrame, first_day: date, horizon: int = 14) -> DataFrame:
    """Return actual and forecast daily counts over the horizon for each category with reviews before ``first_day``."""
    history = counts.filter("day < 0")
    store_model = _StoreVolumeModel(history)
    day = F.col("day")
    weekday = F.pmod("day", F.lit(7))
    decayed_count = F.col("count") * F.pow(
        0.5, (store_model.last_day - day) / _HALF_LIFE_DAYS
    )
    category_stats = history.groupBy("category").agg(
        (F.sum(decayed_count) / float(store_model.exposure.sum())).alias("part"),
        F.array(
            *(
                F.sum(F.when(weekday == index, decayed_count).otherwise(0.0))
                for index in range(7)
            )
        ).alias("seen"),
    )

    baseline_share = F.col("part") * _array_lookup(store_model.pattern, weekday)
    expected_count = baseline_share * _array_lookup(store_model.exposure, weekday)
    seasonal_adjustment = (F.get("seen", weekday) + _PRIOR_REVIEWS) / (
        expected_count + _PRIOR_REVIEWS
    )
    return (
        category_stats.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
        )
        .join(counts, ["category", "day"], "left")
        .select(
            "category",
            F.date_add(F.lit(first_day), day).alias("forecast_day"),
            F.coalesce("count", F.lit(0)).alias("actual_count"),
            (
                _array_lookup(store_model.trend(np.arange(horizon)), day)
                * baseline_share
                * seasonal_adjustment
            ).alias("forecast_count"),
        )
    )


def review_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_DAY
) -> DataFrame:
    """Forecast each category's daily review count for the two weeks starting on ``first_day``."""
    apps, feed = read_tables(spark, data_dir, "apps", "review_feed")
    return forecast_volume(materialize(daily_counts(apps, feed, first_day)), first_day)
