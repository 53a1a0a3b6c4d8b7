"""Shared training utilities for the supervised models."""

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.storage.folders import cached


def is_held_out(app_column: str = "app") -> Column:
    """Flag a deterministic 25% of apps, selected by name hash, to exclude from training and use for evaluation."""
    return F.substring(F.md5(app_column), 1, 1).isin("0", "1", "2", "3")


def fit(
    feature_stages: list[Transformer],
    estimator: Estimator,
    train_df: DataFrame,
    default_label: float,
) -> PipelineModel:
    """Fit an estimator on rows with a ``label``. With no training rows, the model always predicts ``default_label``.

    The ``feature_stages`` produce the ``features`` column and are included in the returned pipeline. The estimator
    makes several passes over the features, so they are computed once and cached.
    """
    if train_df.isEmpty():
        placeholders = [
            F.lit([] if dtype.startswith("array") else 0).cast(dtype).alias(name)
            for name, dtype in train_df.dtypes
        ]
        train_df = (
            train_df.sparkSession.range(1)
            .select(*placeholders)
            .withColumn("label", F.lit(default_label))
        )
    with cached(
        PipelineModel(feature_stages).transform(train_df).select("features", "label")
    ) as features_df:
        return PipelineModel([*feature_stages, estimator.fit(features_df)])
