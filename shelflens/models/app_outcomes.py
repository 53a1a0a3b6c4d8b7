"""Predict an app's rating and its probability of reaching a million installs from its listing.

Both models are regularised linear models with one row per app. No feature is derived from a model's target
column, so the labels of held-out apps cannot leak into any prediction.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.listing import (
    euro_price,
    install_count,
    long_form_date,
    os_version,
    split_list,
    size_in_megabytes,
)
from shelflens.functions.numbers import clamp, parse_count, finite_number
from shelflens.models.training import fit, is_held_out
from shelflens.operators.cleaning import drop_incomplete
from shelflens.reviews.scores import polarity_per_app
from shelflens.sources.tables import read_table, read_tables
from shelflens.storage.folders import materialize

HIT_INSTALLS = 1_000_000

_TAG_FIELDS = ("category", "genres", "app_type", "content_rating")
_HASHED_TAGS = 2**14
# Prior strength: an app's mean polarity is smoothed as if it had this many extra reviews of polarity 0.
_PRIOR_REVIEWS = 3


def _developer_features() -> dict[str, Column]:
    """Return per-app aggregate expressions for developer-controlled features, clamped to limit the effect of typos."""
    return {
        "log_size": F.log1p(clamp(F.max(size_in_megabytes("app_size")), 0, 10_000)),
        "log_price": F.log1p(clamp(F.max(euro_price("price")), 0, 1_000)),
        "update_year": clamp(
            F.unix_date(F.max(long_form_date("last_updated"))) / 365.25 - 50, -15, 30
        ),
        "os_major": clamp(F.min(os_version("android_ver")[0]), 0, 30),
        "version_varies": F.max(
            (F.col("current_ver") == "Varies with device").cast("double")
        ),
    }


def _tags(field: str) -> Column:
    """Split a field into ``field=value`` tags, so the same value in different fields stays distinct."""
    return F.transform(
        split_list(field), lambda value: F.concat(F.lit(f"{field}="), value)
    )


def _build_app_features(
    apps: DataFrame, feature_exprs: dict[str, Column], label: Column
) -> DataFrame:
    """Return one row per app with ``tags``, the aggregated features and ``label``, and the ``held_out`` flag."""
    listings = drop_incomplete(apps)
    tags = listings.select(
        "app", F.explode(F.concat(*map(_tags, _TAG_FIELDS))).alias("tag")
    )
    return (
        listings.groupBy("app")
        .agg(
            *(expr.alias(name) for name, expr in feature_exprs.items()),
            label.cast("double").alias("label"),
        )
        .join(tags.groupBy("app").agg(F.collect_set("tag").alias("tags")), "app")
        .withColumn("held_out", is_held_out())
    )


def _fit_and_predict(
    app_features: DataFrame,
    feature_columns: list[str],
    estimator: Estimator,
    default_label: float,
) -> DataFrame:
    """Train on labelled, non-held-out apps and score all apps. Null features get 0 and a missing-value indicator."""
    missing_flags = {
        f"no_{name}": F.isnull(name).cast("double") for name in feature_columns
    }
    imputed = materialize(
        app_features.withColumns(missing_flags).fillna(0.0, feature_columns)
    )
    feature_stages = [
        HashingTF(inputCol="tags", outputCol="hashed_tags", numFeatures=_HASHED_TAGS),
        VectorAssembler(
            inputCols=["hashed_tags", *feature_columns, *missing_flags],
            outputCol="features",
        ),
    ]
    return fit(
        feature_stages,
        estimator,
        imputed.filter("NOT held_out AND label IS NOT NULL"),
        default_label,
    ).transform(imputed)


def impute_ratings(apps: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each app's highest known rating and a rating from 1 to 5 predicted from its listing and reviews."""
    feature_exprs = _developer_features() | {
        "log_votes": F.log1p(F.max(parse_count("reviews"))),
        "log_installs": F.log1p(F.max(install_count("installs"))),
    }
    rating = finite_number("rating")
    shrinkage_weight = F.col("scored_count") / (F.col("scored_count") + _PRIOR_REVIEWS)
    sentiment_exprs = {
        "trust": shrinkage_weight,
        "trusted_polarity": shrinkage_weight * clamp(F.col("average_polarity"), -1, 1),
    }
    app_features = _build_app_features(
        apps, feature_exprs, F.max(F.when(rating.between(1, 5), rating))
    ).join(
        polarity_per_app(reviews)
        .withColumns(sentiment_exprs)
        .select("app", *sentiment_exprs),
        "app",
        "left",
    )
    estimator = LinearRegression(regParam=0.01, maxIter=30)
    predictions = _fit_and_predict(
        app_features, [*feature_exprs, *sentiment_exprs], estimator, 3.0
    )
    return predictions.select(
        "app",
        "held_out",
        F.col("label").alias("known_rating"),
        clamp(F.col("prediction"), 1, 5).alias("predicted_rating"),
    )


def predict_hits(apps: DataFrame) -> DataFrame:
    """Flag apps with at least a million installs and predict that probability from developer-controlled features."""
    feature_exprs = _developer_features()
    app_features = _build_app_features(
        apps, feature_exprs, F.max(install_count("installs")) >= HIT_INSTALLS
    )
    predictions = _fit_and_predict(
        app_features,
        list(feature_exprs),
        LogisticRegression(regParam=0.01, maxIter=30),
        0.0,
    )
    return predictions.select(
        "app",
        "held_out",
        F.col("label").cast("boolean").alias("is_hit"),
        vector_to_array("probability")[1].alias("hit_probability"),
    )


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every app's rating to impute the NaN ratings that would propagate into genre averages."""
    return impute_ratings(*read_tables(spark, data_dir, "apps", "app_reviews"))


def million_install_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each app's probability of reaching a million installs from developer-controlled features."""
    return predict_hits(read_table(spark, data_dir, "apps"))
