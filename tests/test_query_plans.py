"""Tests for the physical plan properties that jobs need to scale on a cluster."""

import re

import pytest

from shelflens import queries
from shelflens.plans.best_apps import select_top_rated
from shelflens.sources.csv_files import read_csv
from shelflens.sources.schemas import RATED_LISTING
from tests.awkward_store import CATALOGUE_HEADER

pytestmark = pytest.mark.usefixtures("like_a_cluster")

# Maximum number of shuffles allowed for each query.
EXPECTED_SHUFFLE_COUNTS = {
    queries.clean_catalogue: 0,
    queries.catalogue_in_true_units: 0,
    queries.average_sentiment_report: 1,
    queries.app_sentiment_profile: 1,
    queries.review_coverage: 1,
    queries.catalogue_one_row_per_app: 1,
    queries.rating_band_table: 1,
    queries.catalogue_column_profile: 2,
    queries.top_apps_per_genre: 2,
    queries.extreme_reviews_per_app: 2,
    queries.best_apps_with_bad_reviews: 2,
    queries.weighted_genre_metrics: 3,
    queries.approx_genre_distinct_counts: 3,
    queries.rolling_app_sentiment: 3,
    queries.stored_genre_metrics: 4,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_plan_limits_shuffles_and_avoids_unscalable_operators(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert len(re.findall(r"\) Exchange", plan)) <= EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [queries.weighted_genre_metrics, queries.catalogue_cube, queries.review_coverage],
)
def test_score_queries_prune_review_text_column(spark, awkward_dir, plan_of, query):
    assert "ReadSchema: struct<app:string,sentiment_polarity:string>" in plan_of(
        query(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.top_apps_per_genre,
        queries.extreme_reviews_per_app,
        queries.review_sample_per_app,
        queries.trending_apps,
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, awkward_dir, plan_of, query):
    assert re.search(
        r"(row_number|dense_rank)\(.*\), \d+, Partial",
        plan_of(query(spark, awkward_dir)),
    )


def test_reviews_are_sampled_before_text_is_shuffled(spark, awkward_dir, plan_of):
    plan = plan_of(queries.review_sample_per_app(spark, awkward_dir))
    operators = re.findall(r"\) (Exchange|WindowGroupLimit)\n.*translated", plan)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_name_variants_are_shuffled_once_without_text(spark, awkward_dir, plan_of):
    plan = plan_of(queries.orphan_review_matches(spark, awkward_dir))
    shuffle_inputs = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]
    variant_inputs = [
        columns for columns in shuffle_inputs if columns & {"gap", "text"}
    ]
    assert variant_inputs == [{"name", "known", "shift", "block", "gap"}]
    assert not any("half_outline" in columns for columns in shuffle_inputs)
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan)


def test_sentiment_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    plan = plan_of(queries.approx_complaint_phrases(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(sentiment,Negative\)", plan)


def test_best_apps_filters_before_single_shuffle(spark, tmp_path, plan_of):
    (tmp_path / "catalogue.csv").write_text(CATALOGUE_HEADER)
    plan = plan_of(select_top_rated(read_csv(spark, str(tmp_path), RATED_LISTING)))
    assert re.findall(r"\) (Filter|Exchange)", plan)[-2:] == ["Filter", "Exchange"]
    assert plan.count(") Exchange") == plan.count("regexp_extract_all") == 1
