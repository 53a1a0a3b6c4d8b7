"""Market segmentation of apps using k-means on rating, review volume and installs."""

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.listing import install_count
from shelflens.functions.numbers import parse_count, finite_number
from shelflens.operators.cleaning import drop_incomplete
from shelflens.sources.tables import read_table
from shelflens.storage.folders import materialize

_FEATURE_COLUMNS = ("rating", "reviews", "installs")
_MAX_FIT_ATTEMPTS = 5


def _aggregate_app_features(apps: DataFrame) -> DataFrame:
    parsed = drop_incomplete(apps).select(
        "app",
        finite_number("rating").alias("rating"),
        parse_count("reviews").alias("reviews"),
        install_count("installs").alias("installs"),
    )
    valid = parsed.dropna().filter(F.col("rating").between(1, 5))
    return valid.groupBy("app").agg(
        *(F.max(name).alias(name) for name in _FEATURE_COLUMNS)
    )


def _to_feature_vector(features: Iterable[Column]) -> Column:
    return array_to_vector(F.array(*features)).alias("features")


def _fit_kmeans_with_retries(
    points: DataFrame, num_segments: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a different seed in the rare case that a cluster ends up empty.

    A few outliers can dominate the sampling in an initialisation step, so one step is run per segment. The
    tolerance is zero to avoid stopping early, since a dense cluster may be narrower than any fixed tolerance.
    """
    estimator = KMeans(
        k=num_segments,
        initSteps=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=50,
        tol=0.0,
    )
    expected_clusters = min(num_segments, points.count())
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            break
    return model


def segment_apps(apps: DataFrame, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Return each app's maximum rating, reviews and installs, along with its segment id.

    The counts span many orders of magnitude, so they are log-transformed, and all three features are
    standardised to carry equal weight. Apps with identical features are fitted as one weighted point.
    """
    app_features = materialize(_aggregate_app_features(apps))
    feature_exprs = F.col("rating"), F.log1p("reviews"), F.log1p("installs")
    stats = app_features.select(
        *(F.struct(F.avg(expr), F.stddev_pop(expr)) for expr in feature_exprs)
    ).first()
    scaled_features = [
        (expr - mean) / stddev
        for expr, (mean, stddev) in zip(feature_exprs, stats)
        if stddev
    ]
    if not scaled_features:
        return app_features.withColumn("segment", F.lit(0))

    points = materialize(
        app_features.groupBy(*_FEATURE_COLUMNS)
        .count()
        .select(_to_feature_vector(scaled_features), "count")
    )
    model = _fit_kmeans_with_retries(points, num_segments, seed)
    return model.transform(
        app_features.select("*", _to_feature_vector(scaled_features))
    ).drop("features")


def app_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the apps into eight market segments by rating, review volume and installs."""
    return segment_apps(read_table(spark, data_dir, "apps"))
