"""Tests for the quality classifier and its underlying positive-unlabelled (PU) learning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflens.llm import pu_learning
from shelflens.llm.quality import (
    build_feature_table,
    train_quality_model,
    score_quality,
)
from shelflens.llm.queries import document_quality
from tests.builders import as_frame
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    assign_fold,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def ids(spark, doc_ids):
    return as_frame(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def generate_mixture_data(spark, num_samples, num_features, trusted):
    """Return a feature matrix and its DataFrame, with the first 40% positive and the first ``trusted`` rows labelled."""
    features = np.random.default_rng(0).normal(size=(num_samples, num_features))
    features[: num_samples * 4 // 10, 0] += 6
    rows = [(sample.tolist(), index < trusted) for index, sample in enumerate(features)]
    return features, as_frame(
        spark, "features array<double>, trusted boolean", rows
    ).coalesce(2)


def test_recovers_class_prior_and_classes_without_negative_labels(spark):
    features, training_df = generate_mixture_data(spark, 3000, 2, trusted=400)
    model = pu_learning.fit(training_df)
    assert model.prior == pytest.approx(0.4, abs=0.03)
    probabilities = np.array(
        training_df.select(model.probability(F.col("features"))).collect()
    ).ravel()
    assert np.mean((probabilities > 0.5) == (np.arange(len(features)) < 1200)) > 0.97


def test_minimises_non_negative_risk_when_unbiased_risk_would_be_negative(spark):
    features, training_df = generate_mixture_data(spark, 200, 30, trusted=10)
    model = pu_learning.fit(training_df, prior=0.4)

    def compute_risks(weights):
        margins = weights[0] + features @ weights[1:]
        negative_class_risk = (
            np.logaddexp(0, margins).mean() - 0.4 * np.logaddexp(0, margins[:10]).mean()
        )
        penalty = (
            pu_learning.RIDGE_PENALTY * features.var(axis=0) @ weights[1:] ** 2 / 2
        )
        return (
            0.4 * np.logaddexp(0, -margins[:10]).mean()
            + max(0, negative_class_risk)
            + penalty,
            negative_class_risk,
        )

    fitted_weights = np.array([model.intercept, *model.weights])
    fitted_risk, negative_class_risk = compute_risks(fitted_weights)
    assert negative_class_risk == pytest.approx(0, abs=1e-3)
    perturbations = np.random.default_rng(1).normal(
        scale=0.02, size=(200, len(fitted_weights))
    )
    assert all(
        compute_risks(candidate)[0] > fitted_risk - 1e-4
        for candidate in [
            *(fitted_weights + perturbations),
            0.9 * fitted_weights,
            1.1 * fitted_weights,
        ]
    )


def test_scoring_handles_edge_cases_and_uses_full_text(spark):
    clean_docs = [(doc_id, generate_text(doc_id, 40 + doc_id)) for doc_id in range(120)]
    # Synthetic all-caps spam.
    spam_docs = [
        (doc_id, "BUY!! NOW!! " * (doc_id - 180)) for doc_id in range(200, 260)
    ]
    edge_case_docs = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        clean_docs[0],
        (None, clean_docs[1][1]),
        (400, f"{clean_docs[99][1]} {spam_docs[0][1] * 5000}"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_docs + spam_docs + edge_case_docs)
    )
    scored_df = score_quality(
        docs_df,
        train_quality_model(
            build_feature_table(docs_df), ids(spark, [*range(0, 120, 2), 0, None, 999])
        ),
    )
    rows = scored_df.select("doc_id", "quality").collect()
    score_by_doc_id = dict(rows)
    assert len(rows) == len(clean_docs + spam_docs + edge_case_docs) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert (
        min(score_by_doc_id[doc_id] for doc_id, _ in clean_docs)
        > 0.5
        > max(score_by_doc_id[doc_id] for doc_id, _ in [*spam_docs, edge_case_docs[-1]])
    )
    assert [score_by_doc_id[doc_id] for doc_id in (300, 301, 302, None)] == [
        0,
        0,
        0,
        score_by_doc_id[1],
    ]
    assert_conflicting_columns_preserved(scored_df)


def test_non_empty_text_scores_one_half_without_trusted_documents(spark):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    for training_df in (docs_df, create_documents_df(spark, [])):
        model = train_quality_model(build_feature_table(training_df), ids(spark, []))
        assert_rows(score_quality(docs_df, model).drop("text"), [(1, 0.5), (2, 0.0)])
    assert_rows(score_quality(create_documents_df(spark, []), model), [])


def test_held_out_recall_meets_threshold_for_each_class(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = document_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) / len(is_correct) >= 0.9
