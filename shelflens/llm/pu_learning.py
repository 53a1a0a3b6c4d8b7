"""Positive-unlabelled (PU) logistic regression, trained on trusted positives and unlabelled rows only.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). Given the class prior p,
the negative risk is the risk of classifying all unlabelled rows as negative, minus p times the same risk for the
positives. This estimate is unbiased but can go negative when the model overfits, so it is clamped at zero:

    risk = p * loss(positives as positive) + max(0, loss(unlabelled as negative) - p * loss(positives as negative))

The input has ``features`` and ``trusted`` columns. The unlabelled set consists of all rows, including trusted ones.
Each iteration aggregates over all rows on the cluster and collects only the sums to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.arrays import array_literal

RIDGE_PENALTY = 1e-3
MAX_ITERATIONS = 40

_TOLERANCE = 1e-5
_MIN_VARIANCE = 1e-4
_TYPICAL_SHARE = 0.9
_DISTANCE_BINS, _BINS_PER_DOUBLING = 512, 16

Statistic = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PuModel:
    """Fitted weights and the class prior used in training. All fields are JSON-serialisable."""

    intercept: float
    weights: tuple[float, ...]
    prior: float

    def probability(self, features: Column) -> Column:
        """Return the predicted probability of the positive class."""
        terms = F.transform(
            array_literal(self.weights, "double"),
            lambda weight, i: weight * features[i],
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
            )
        )


class _Risk(NamedTuple):
    """A risk term evaluated at given weights, with its gradient (``slope``) and Hessian (``curvature``)."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray


def _aggregate_statistic(
    df: DataFrame, statistic: Statistic
) -> tuple[np.ndarray, np.ndarray]:
    """Sum an additive statistic over the trusted rows and over all rows, prepending a constant 1 to the features."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            features = np.insert(
                batch["features"].flatten().to_numpy().reshape(len(batch), -1),
                0,
                1,
                axis=1,
            )
            trusted_features = features[batch["trusted"].to_numpy(zero_copy_only=False)]
            total += np.append(statistic(trusted_features), statistic(features))
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    totals = (
        df.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    trusted_sums, all_sums = np.array(
        [value for _, value in sorted(totals.collect())]
    ).reshape(2, -1)
    return trusted_sums, all_sums


def _to_square_matrix(values: np.ndarray) -> np.ndarray:
    return values.reshape(math.isqrt(len(values)), -1)


def _mean_and_covariance(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of the features from their flattened Gram matrix."""
    moments = _to_square_matrix(gram) / gram[0]
    mean = moments[0, 1:]
    return mean, moments[1:, 1:] - np.outer(mean, mean) + _MIN_VARIANCE * np.eye(
        len(mean)
    )


def _estimate_class_prior(
    df: DataFrame, mean: np.ndarray, covariance: np.ndarray
) -> float:
    """Estimate the class prior from the fraction of rows near the trusted mean, by Mahalanobis distance.

    This region has almost no negatives, so the fraction of all rows in it is p times the fraction of trusted rows
    (Blanchard et al., "Semi-Supervised Novelty Detection", 2010). The estimate is lowered by one standard error:
    overestimating the prior causes false positives, while underestimating it only reduces confidence in positives.
    """
    precision = np.linalg.inv(covariance)

    def compute_histogram(features: np.ndarray) -> np.ndarray:
        centred = features[:, 1:] - mean
        bins = _BINS_PER_DOUBLING * np.log2(
            1 + np.abs((centred @ precision * centred).sum(axis=1))
        )
        return np.bincount(
            np.minimum(bins, _DISTANCE_BINS - 1).astype(int), minlength=_DISTANCE_BINS
        )

    trusted, unlabelled = (
        counts.cumsum() for counts in _aggregate_statistic(df, compute_histogram)
    )
    cutoff_bin = trusted.searchsorted(_TYPICAL_SHARE * trusted[-1])
    trusted_fraction = trusted[cutoff_bin] / trusted[-1]
    standard_error = math.sqrt(trusted_fraction * (1 - trusted_fraction) / trusted[-1])
    return min(
        1.0,
        float(
            unlabelled[cutoff_bin]
            / unlabelled[-1]
            / (trusted_fraction + standard_error)
        ),
    )


def _compute_risks(
    df: DataFrame, weights: np.ndarray, prior: float, penalty: np.ndarray
) -> tuple[_Risk, _Risk]:
    """Return the positive risk including the ridge penalty, and the unbiased estimate of the negative risk."""

    def sum_negative_loss_stats(features: np.ndarray) -> np.ndarray:
        margins = features @ weights
        probs = (1 + np.tanh(margins / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features
        return np.concatenate(
            (
                features.sum(axis=0),
                [np.logaddexp(0, margins).sum()],
                probs @ features,
                *hessian,
            )
        )

    def average_stats(sums: np.ndarray) -> tuple[np.ndarray, _Risk]:
        mean, loss, gradient, hessian = np.split(
            sums / sums[0], np.cumsum([len(weights), 1, len(weights)])
        )
        return mean, _Risk(loss[0], gradient, _to_square_matrix(hessian))

    (mean, trusted), (_, unlabelled) = map(
        average_stats, _aggregate_statistic(df, sum_negative_loss_stats)
    )
    # The logistic loss for a positive label equals the loss for a negative label minus the margin.
    positive = _Risk(
        prior * (trusted.value - mean @ weights) + penalty @ weights**2 / 2,
        prior * (trusted.slope - mean) + penalty * weights,
        prior * trusted.curvature + np.diag(penalty),
    )
    return positive, _Risk(
        *(
            all_term - prior * trusted_term
            for all_term, trusted_term in zip(unlabelled, trusted)
        )
    )


def _minimise_risk(
    df: DataFrame, prior: float, penalty: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimise the non-negative risk with Newton's method.

    The objective is convex but not differentiable where the negative risk is zero. Each step weights that term by a
    ``multiplier`` in [0, 1], moving it as close to zero as improves the objective without overshooting.
    A step that increases the risk is halved.
    """
    weights = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    multiplier = 1.0
    best_risk = math.inf
    for _ in range(max_iter):
        positive, negative = _compute_risks(df, weights + step, prior, penalty)
        risk = positive.value + max(0.0, negative.value)
        if risk > best_risk:
            step = step / 2
            continue
        weights, best_risk = weights + step, risk
        inv_hessian = np.linalg.pinv(
            positive.curvature + multiplier * negative.curvature, hermitian=True
        )
        sensitivity = max(
            negative.slope @ inv_hessian @ negative.slope, np.finfo(float).eps
        )
        multiplier = np.clip(
            (negative.value - negative.slope @ inv_hessian @ positive.slope)
            / sensitivity,
            0,
            1,
        )
        step = -inv_hessian @ (positive.slope + multiplier * negative.slope)
        predicted_risk = (
            positive.value
            + positive.slope @ step
            + max(0.0, negative.value + negative.slope @ step)
        )
        if risk - predicted_risk < _TOLERANCE:
            break
    return weights


def fit(
    df: DataFrame,
    prior: float | None = None,
    ridge: float = RIDGE_PENALTY,
    max_iter: int = MAX_ITERATIONS,
) -> PuModel:
    """Fit a model on a materialized DataFrame of ``features`` and ``trusted``, estimating ``prior`` if not given.

    If there are no trusted rows, the model predicts 0.5 for every row.
    """
    df = df.select("features", "trusted")
    trusted_gram, all_gram = _aggregate_statistic(
        df, lambda features: features.T @ features
    )
    if not trusted_gram.any():
        return PuModel(0.0, (), 0.5)
    prior = (
        _estimate_class_prior(df, *_mean_and_covariance(trusted_gram))
        if prior is None
        else prior
    )
    # Weighting the penalty by the variances is the same as standardising the features.
    penalty = ridge * np.append(
        _MIN_VARIANCE, _mean_and_covariance(all_gram)[1].diagonal()
    )
    intercept, *weights = _minimise_risk(df, prior, penalty, max_iter).tolist()
    return PuModel(intercept, tuple(weights), prior)
