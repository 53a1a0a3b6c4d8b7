"""Store-wide weekly sentiment, adjusted for the mix of apps reviewed each week.

The model is polarity = mean + app effect + week effect, fitted by least squares with an L2 penalty of 1 on
every effect. Given the week effects, each app effect has a closed form, so app effects can be eliminated, leaving
a linear system with one unknown per week. It is solved with the conjugate gradient method. Each iteration scans
a table with one row per app and collects only one value per week to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.feeds.events import get_polarity_events
from shelflens.sources.tables import read_table
from shelflens.storage.folders import materialize

_MAX_ITERATIONS_PER_UNKNOWN = 4


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a positive definite system with Jacobi preconditioning until the residual norm is within ``tolerance``.

    Exact arithmetic needs at most one iteration per unknown, so needing several times as many is an error.
    """
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    rho = residual @ direction
    for _ in range(_MAX_ITERATIONS_PER_UNKNOWN * len(rhs) + 1):
        if np.linalg.norm(residual) <= tolerance:
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / previous_rho * direction
    raise ArithmeticError(
        f"the week effects do not converge: the residual is still {np.linalg.norm(residual):.3g}"
    )


def adjust_for_app_mix(feed: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Return each week's review count, raw mean polarity and adjusted polarity (overall mean plus week effect).

    The penalty keeps every eigenvalue of the system at 1 or more, so ``tolerance`` bounds the error in each effect.
    """
    app_stats = materialize(
        get_polarity_events(feed)
        .filter(F.col("polarity").between(-1, 1))
        .groupBy("app", F.trunc(F.to_date("posted_at"), "week").alias("week_start"))
        .agg(F.count("*").alias("count"), F.sum("polarity").alias("total"))
        .groupBy("app")
        .agg(
            F.collect_list(F.struct("week_start", "count", "total")).alias("weeks"),
            F.sum("total").alias("app_total"),
            (F.sum("count") + 1.0).alias("damping"),
        )
        .drop("app")
    )

    def aggregate_by_week(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return (
            df.select("*", F.inline("weeks"))
            .groupBy("week_start")
            .agg(*map(F.expr, agg_exprs))
        )

    weekly_stats = aggregate_by_week(
        app_stats,
        "sum(count) AS reviews",
        "sum(total) AS total",
        "sum(total - count * app_total / damping) AS unexplained",
        "sum(count / damping) AS pull_of_mean",
        "1 + sum(count * (1 - count / damping)) AS diagonal",
    )
    weekly_rows = weekly_stats.collect()
    week_starts = [week.week_start for week in weekly_rows]
    review_counts, polarity_sums, residual_sums, mean_coeffs, diagonal = (
        np.array([week[1:] for week in weekly_rows]).reshape(-1, 5).T
    )
    mean = polarity_sums.sum() / max(review_counts.sum(), 1)

    def to_week_map(vector: np.ndarray) -> Column:
        entries = ", ".join(
            f"DATE '{start}', {value:.17e}" for start, value in zip(week_starts, vector)
        )
        return F.expr(f"cast(map({entries}) AS map<date, double>)")

    def matvec(vector: np.ndarray) -> np.ndarray:
        effects = to_week_map(vector)
        exposure = F.aggregate(
            "weeks",
            F.lit(0.0),
            lambda acc, week: acc + week["count"] * effects[week["week_start"]],
        )
        absorbed = dict(
            aggregate_by_week(
                app_stats.withColumn("exposure", exposure),
                "sum(count * exposure / damping)",
            ).collect()
        )
        return (review_counts + 1) * vector - np.array(
            [absorbed[start] for start in week_starts]
        )

    effects = _conjugate_gradients(
        matvec, residual_sums - mean * mean_coeffs, diagonal, tolerance
    )
    return weekly_stats.select(
        "week_start",
        F.col("reviews").alias("review_count"),
        (F.col("total") / F.col("reviews")).alias("average_polarity"),
        to_week_map(mean + effects)[F.col("week_start")].alias("adjusted_polarity"),
    )


def mix_adjusted_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate the store's weekly sentiment trend from changes in which apps are reviewed."""
    return adjust_for_app_mix(read_table(spark, data_dir, "review_feed"))
