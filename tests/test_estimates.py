"""Tests for sketches, sampling and iterative fits against exact results from naive reference implementations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflens import queries
from shelflens.feeds.monitoring import sample_reviews
from shelflens.models import weekly_trend
from shelflens.sketches.distributions import frequent_phrases
from shelflens.sources.tables import read_table
from tests.brute_force import merge_overlapping
from tests.builders import as_frame, review, write_store
from tests.comparison import assert_rows, collect_rows, select


def is_close_count(estimate: int, count: int) -> bool:
    return abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_distinct_apps_and_texts_per_genre(spark, store_dir):
    exact = select(
        store_dir,
        """SELECT genre, count(*), count(DISTINCT app), count(DISTINCT translated_review)
        FROM app_reviews JOIN app_genres USING (app) WHERE translated_review <> 'nan' GROUP BY genre""",
    )
    estimated = collect_rows(queries.approx_genre_distinct_counts(spark, store_dir))
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3] and is_close_count(actual[3], expected[3])


def test_approx_distinct_apps_per_period(spark, store_dir):
    exact = select(
        store_dir,
        """SELECT grain, date_trunc(grain, posted_at)::DATE, count(*), count(DISTINCT app)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM feed_reviews)
        WHERE app IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL""",
    )
    estimated = collect_rows(queries.approx_reviewed_apps_by_period(spark, store_dir))
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3] and is_close_count(actual[3], expected[3])


def test_phrases_overlap_but_never_span_two_reviews(spark):
    reviews = as_frame(
        spark, "translated_review string", [("a b, a b",), ("alone",), ("",)]
    )
    assert_rows(frequent_phrases(reviews), [("a b", 2, 3), ("b a", 1, 3)])


def test_frequent_phrase_is_retained_when_sketch_exceeds_capacity(spark):
    rare_phrase = F.concat(
        F.lit("rare "),
        F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij"),
    )
    text = F.when(F.col("id") % 1000 == 0, "keeps crashing").otherwise(rare_phrase)
    [(phrase, estimate, total)] = frequent_phrases(
        spark.range(400_000).withColumn("translated_review", text)
    ).collect()
    assert (phrase, total) == ("keeps crashing", 400_000) and 400 <= estimate <= 480


def test_sample_is_uniform_with_expected_sizes_and_weights(spark, store_dir):
    review_ids_by_app = dict(
        select(
            store_dir,
            """SELECT app, list(review_id ORDER BY review_id) FROM feed_reviews
            WHERE app IS NOT NULL AND translated_review IS NOT NULL GROUP BY app""",
        )
    )
    sampled_rows = collect_rows(queries.review_sample_per_app(spark, store_dir))
    reviews = set(
        select(
            store_dir,
            "SELECT review_id, app, translated_review, sentiment FROM review_feed",
        )
    )
    assert len({row[:4] for row in sampled_rows} & reviews) == len(sampled_rows)
    expected_sizes = {
        (app, max(len(ids) / 20, 1)): min(len(ids), 20)
        for app, ids in review_ids_by_app.items()
    }
    assert Counter((row[1], row[4]) for row in sampled_rows) == expected_sizes
    downsampled = [
        (review_ids_by_app[app], review_id)
        for review_id, app, *_, weight in sampled_rows
        if weight > 1
    ]
    positions = [
        (ids.index(review_id) + 0.5) / len(ids) for ids, review_id in downsampled
    ]
    assert abs(np.mean(positions) - 0.5) <= 1.5 / np.sqrt(len(positions))


def test_sample_is_independent_of_row_order_and_duplicates(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, "review_feed")
    assert_rows(
        sample_reviews(feed.union(feed).repartition(5)),
        collect_rows(sample_reviews(feed)),
    )


def test_review_rings_are_connected_components_of_apps_sharing_texts(spark, store_dir):
    app_groups = select(
        store_dir,
        """SELECT list(DISTINCT app) AS apps FROM app_reviews WHERE app IS NOT NULL
        GROUP BY translated_review HAVING length(translated_review) >= 100 AND len(apps) > 1""",
    )
    rings = merge_overlapping(apps for (apps,) in app_groups)
    expected = [(app, min(ring), len(ring)) for ring in rings for app in ring]
    assert_rows(queries.copied_review_rings(spark, store_dir), expected)


def test_only_long_identical_texts_link_apps(spark, tmp_path):
    # The texts are synthetic; only their length in code points matters.
    apps_by_text = {"x" * 100: "BC", "y" * 100: "CA", "X" * 100: "DD", "😀" * 99: "DE"}
    reviews = [
        review(app, text=text)
        for text, apps in apps_by_text.items()
        for app in [*apps, None]
    ]
    rings = queries.copied_review_rings(
        spark, write_store(tmp_path, app_reviews=reviews)
    )
    assert_rows(rings, [("A", "A", 3), ("B", "A", 3), ("C", "A", 3)])


def test_weekly_trend_matches_least_squares_solution(spark, store_dir):
    scores_sql = "SELECT app, date_trunc('week', posted_at)::DATE, polarity FROM dated_scores WHERE abs(polarity) <= 1"
    apps, weeks, polarities = map(np.array, zip(*select(store_dir, scores_sql)))
    (_, app_idx), (week_starts, week_idx) = (
        np.unique(keys, return_inverse=True) for keys in (apps, weeks)
    )
    deviations = polarities - polarities.mean()
    week_effects = np.zeros(len(week_starts))
    for _ in range(3000):
        app_effects = np.bincount(app_idx, deviations - week_effects[week_idx]) / (
            np.bincount(app_idx) + 1
        )
        week_effects = np.bincount(week_idx, deviations - app_effects[app_idx]) / (
            np.bincount(week_idx) + 1
        )

    trend = (
        queries.mix_adjusted_sentiment_trend(spark, store_dir)
        .orderBy("week_start")
        .toPandas()
    )
    assert list(trend.week_start) == list(week_starts) and list(
        trend.review_count
    ) == list(np.bincount(week_idx))
    np.testing.assert_allclose(
        trend.average_polarity,
        np.bincount(week_idx, polarities) / np.bincount(week_idx),
        atol=1e-12,
    )
    np.testing.assert_allclose(
        trend.adjusted_polarity, polarities.mean() + week_effects, atol=1e-5
    )


def compute_expected_raking_weights(data_dir: str, num_iterations: int) -> list[tuple]:
    listings = select(
        data_dir,
        "SELECT main_category, app_type, installs, coalesce(app IN (SELECT app FROM app_reviews), false) FROM listings",
    )
    cell_counts = Counter(row[:3] for row in listings)
    reviewed_counts = Counter(row[:3] for row in listings if row[3])
    weights = dict.fromkeys(reviewed_counts, 1.0)
    for margin in [0, 1, 2] * num_iterations:
        target, current = Counter(row[margin] for row in listings), Counter()
        for cell, weight in weights.items():
            current[cell[margin]] += weight * reviewed_counts[cell]
        weights = {
            cell: weight * target[cell[margin]] / current[cell[margin]]
            for cell, weight in weights.items()
        }
    return [
        (*cell, cell_counts[cell], reviewed_counts[cell], weight)
        for cell, weight in weights.items()
    ]


def test_coverage_weights_match_reference_raking(spark, store_dir):
    assert_rows(
        queries.review_coverage_weights(spark, store_dir),
        compute_expected_raking_weights(store_dir, 20),
    )


def test_conjugate_gradients_raises_on_non_convergence():
    asymmetric_matrix = np.array([[1.0, 3.0], [-3.0, 1.0]])
    with pytest.raises(ArithmeticError, match="do not converge"):
        weekly_trend._conjugate_gradients(
            asymmetric_matrix.dot, np.ones(2), np.ones(2), tolerance=1e-5
        )
