"""Tests for model accuracy on held-out data and robustness to irrelevant input."""

from collections import Counter
from datetime import date, timedelta
from hashlib import md5
from itertools import groupby, product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelflens import queries
from shelflens.models import review_text
from shelflens.sources.tables import read_tables
from tests.builders import as_frame, at, listing, review, write_store
from tests.comparison import assert_rows, collect_rows, select

SENTIMENT_LABELS = {"Positive", "Neutral", "Negative"}


def is_held_out(app: str) -> bool:
    return md5(app.encode()).hexdigest()[0] in "0123"


def root_mean_square(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def test_label_classifier_accuracy_on_held_out_reviews(
    spark, large_sample_dir, tmp_path
):
    result = queries.sentiment_label_classifier(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    held_out_sql = """SELECT review_id FROM feed_reviews WHERE translated_review IS NOT NULL
        AND NOT (received_at < '2024-06-01' AND coalesce(sentiment, '') IN ('Positive', 'Neutral', 'Negative'))"""
    assert sorted(zip(result.review_id)) == sorted(
        select(large_sample_dir, held_out_sql)
    )
    labelled = result[result.sentiment.isin(SENTIMENT_LABELS)]
    is_correct = labelled.sentiment == labelled.predicted_sentiment
    assert (
        is_correct.mean() >= 0.8
        and is_correct.groupby(labelled.sentiment).mean().mean() >= 0.7
    )

    # Check the saved model against synthetic reviews.
    new_reviews = [
        ("The backup is excellent.", "Positive"),
        ("The backup is dreadful.", "Negative"),
    ]
    saved_model = PipelineModel.load(str(tmp_path / "label_classifier"))
    assert_rows(
        review_text.predict_labels(
            saved_model, as_frame(spark, "translated_review string", new_reviews)
        ),
        new_reviews,
    )


def test_polarity_scorer_rmse_on_held_out_reviews(spark, large_sample_dir, tmp_path):
    result = queries.polarity_scorer(spark, large_sample_dir, str(tmp_path))
    [(train_mean,)] = select(
        large_sample_dir,
        """SELECT avg(polarity) FROM feed_reviews
        WHERE translated_review IS NOT NULL AND abs(polarity) <= 1 AND received_at < '2024-06-01'""",
    )
    scored = result.toPandas().dropna()
    rmse = root_mean_square(scored.predicted_polarity - scored.known_polarity)
    assert rmse <= 0.75 * root_mean_square(scored.known_polarity - train_mean)

    [feed_df] = read_tables(spark, large_sample_dir, "review_feed")
    texts_df = result.select("review_id").join(
        feed_df.select("review_id", "translated_review").distinct(), "review_id"
    )
    rescored_df = review_text.predict_polarities(
        PipelineModel.load(str(tmp_path / "polarity_scorer")), texts_df
    )
    assert_rows(
        rescored_df.drop("translated_review"),
        collect_rows(result.drop("known_polarity")),
    )


def test_rarest_term_in_large_vocabulary_affects_prediction(spark):
    # Synthetic reviews: 4,913 neutral terms, each more frequent than the single positive term.
    neutral_reviews = [
        ("".join(letters), 0.0) for letters in product("abcdefghijklmnopq", repeat=3)
    ]
    train_df = as_frame(
        spark,
        "translated_review string, label double",
        neutral_reviews * 4 + [("zesty", 1.0)] * 3,
    )
    model = review_text.train_polarity_scorer(train_df)
    scored_df = review_text.predict_polarities(
        model, as_frame(spark, "translated_review string", [("zesty",), ("abc",)])
    )
    polarity = dict(scored_df.collect())
    assert polarity["zesty"] > 0.5 > 0.01 > abs(polarity["abc"])


def test_rating_imputation_beats_mean_baseline(spark, large_sample_dir):
    rated = queries.rating_imputation(spark, large_sample_dir).toPandas().dropna()
    held_out = rated[rated.held_out]
    train_mean = rated[~rated.held_out].known_rating.mean()
    rmse = root_mean_square(held_out.predicted_rating - held_out.known_rating)
    assert rmse <= 0.93 * root_mean_square(held_out.known_rating - train_mean)


def test_million_install_prediction_meets_auc_threshold(spark, large_sample_dir):
    held_out = (
        queries.million_install_prediction(spark, large_sample_dir)
        .where("held_out")
        .dropna()
        .toPandas()
    )
    positive_scores, negative_scores = (
        held_out.hit_probability[held_out.is_hit == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.72


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    daily_counts_sql = """SELECT main_category, posted_day, count(DISTINCT review_id)
        FROM feed_reviews JOIN listings USING (app) GROUP BY ALL"""
    counts = Counter(
        {
            (category, day): count
            for category, day, count in select(large_sample_dir, daily_counts_sql)
        }
    )
    error = naive_error = 0
    for category, day, actual, forecast in collect_rows(
        queries.review_volume_forecast(spark, large_sample_dir)
    ):
        assert actual == counts[category, day]
        error += abs(forecast - actual)
        naive_error += abs(
            counts[category, date(2024, 6, 10) + timedelta(day.weekday())] - actual
        )
    assert 0 < error <= 0.9 * naive_error


@pytest.mark.parametrize("crowded", [False, True])
def test_segmentation_converges_to_compact_clusters(
    spark, large_sample_dir, tmp_path, crowded
):
    clustered_apps = [
        listing(f"App {count}", reviews=str(count))
        for start in (10**4, 10**6)
        for count in range(start, start + 100)
    ]
    apps = queries.app_segments(
        spark,
        write_store(tmp_path, apps=clustered_apps) if crowded else large_sample_dir,
    ).toPandas()
    features = np.column_stack(
        [apps.rating, np.log10(1 + apps.reviews), np.log10(1 + apps.installs)]
    )
    features = features[:, np.ptp(features, axis=0) > 0]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(apps.segment) == set(range(8))
    centroids = np.array(
        [features[apps.segment == segment].mean(axis=0) for segment in range(8)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == apps.segment).mean() >= 0.95
    assert ((features - centroids[apps.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


@pytest.mark.parametrize("ratings", [["4.0"] * 3, ["1.0", "5.0", "5.0"]])
def test_segmentation_handles_fewer_points_than_clusters(spark, tmp_path, ratings):
    apps = [
        listing(f"App {i}", rating=rating)
        for i, rating in enumerate([*ratings, "NaN", "7.5"])
    ]
    segmented = queries.app_segments(spark, write_store(tmp_path, apps=apps)).toPandas()
    assert len(segmented) == 3 and segmented.segment.nunique() == len(set(ratings))


def test_recovers_known_topics_despite_noise_words(spark, tmp_path):
    # Synthetic reviews: each covers one topic and draws noise words from a shared vocabulary.
    rng = Random(1)
    topic_words = {
        "Power": ["battery", "drain", "plug"],
        "Sync": ["backup", "cloud", "upload"],
        "Ads": ["ad", "banner"],
    }
    noise_words = [f"{consonant}{vowel}" for consonant in "bdfgk" for vowel in "aeiou"]
    reviews = [
        review(
            app,
            "-0.5" if app == "Ads" else "0.5",
            " ".join(rng.choices(words, k=4) + rng.sample(noise_words, 5)),
        )
        for app, words in topic_words.items()
        for _ in range(200)
    ]
    reviews += [
        review(None, text="ad ad"),
        *(review("Ads", "nan", text) for text in ("nan", "", None)),
    ]
    store = write_store(
        tmp_path,
        apps=[listing(app, genres=f"{app};All") for app in topic_words],
        app_reviews=reviews,
    )
    expected = [
        (genre, words, 200, share, -0.5 if app == "Ads" else 0.5)
        for app, words in topic_words.items()
        for genre, share in ((app, 1.0), ("All", 1 / 3))
    ]
    topics_df = queries.review_topics(spark, store).withColumn(
        "topic_words", F.sort_array("topic_words")
    )
    assert_rows(topics_df.drop("topic"), expected)


def test_topic_shares_sum_to_one_per_genre(spark, sample_dir):
    topics = queries.review_topics(spark, sample_dir).toPandas()
    assert topics.topic.nunique() >= 10
    np.testing.assert_allclose(topics.groupby("genre").topic_share.sum(), 1)


def test_recovers_rare_topics_in_large_vocabulary(spark, tmp_path):
    # Synthetic reviews covering 600 two-word topics; the last topic is the least frequent.
    stems = ["".join(letters) for letters in product("abcdefghi", repeat=3)][:600]
    reviews = [
        review("Alpha", text=f"{stem} {stem}s {stem} {stem}s") for stem in stems * 3
    ][:-1]
    topics_df = queries.review_topics(
        spark, write_store(tmp_path, apps=[listing("Alpha")], app_reviews=reviews)
    )
    expected = [([stem, f"{stem}s"], 2 if stem == stems[-1] else 3) for stem in stems]
    assert_rows(topics_df.select("topic_words", "review_count"), expected)


@pytest.mark.parametrize("words_per_review", [2, 5])
def test_recovers_forty_word_and_single_word_topics(spark, tmp_path, words_per_review):
    # Synthetic reviews: the broad topic samples its 40 words uniformly and in random order.
    rng = Random(2)
    broad_topic_words = ["".join(letters) for letters in product("bdfgklmn", "aeiou")]
    texts = [
        " ".join(rng.sample(broad_topic_words, words_per_review) * 3)
        for _ in range(12_000)
    ]
    texts += ["battery drain battery drain"] * 2000 + ["crash crash"] * 1000
    store = write_store(
        tmp_path,
        apps=[listing("Alpha")],
        app_reviews=[review("Alpha", text=text) for text in texts],
    )
    topics_df = queries.review_topics(spark, store).select(
        F.size("topic_words"), "review_count", "topic_share"
    )
    assert_rows(
        topics_df, [(10, 12_000, 12 / 15), (2, 2000, 2 / 15), (1, 1000, 1 / 15)]
    )
