"""Tests for complex queries on small synthetic datasets, with expected results derived by hand from the query rules."""

import math
from datetime import date

import pytest

from shelflens import queries
from tests.builders import (
    archived_lines,
    at,
    crawl,
    feed_review,
    listing,
    review,
    write_store,
)
from tests.comparison import NAN, assert_rows


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: query(spark, write_store(tmp_path, **tables))


def test_release_impact_uses_two_half_open_14_day_windows(answer):
    crawls = [
        crawl(1, "Alpha", at(days=1)),
        crawl(2, "Alpha", at(days=10), removed=True),
        crawl(3, "Alpha", at(days=20), current_ver="2.0"),
        crawl(4, "Alpha", at(days=90), current_ver="3.0"),
    ]
    cases = [
        (6, -1, -1.0),
        (6, 0, 0.2),
        (20, -1, 0.4),
        (20, 0, 0.5),
        (25, 0, NAN),
        (34, -1, 1.0),
        (34, 0, -1.0),
    ]
    reviews = [
        feed_review(review_id, "Alpha", at(days=day, microseconds=offset_us), polarity)
        for review_id, (day, offset_us, polarity) in enumerate(cases)
    ]
    assert_rows(
        answer(
            queries.release_impact, app_feed=crawls * 2, review_feed=reviews * 2
        ).drop("app", "crawled_at"),
        [(3, "1.0", "2.0", 2, 0.3, 2, 0.75), (4, "2.0", "3.0", 0, None, 0, None)],
    )


def test_review_is_matched_to_app_version_as_of_posting_time(answer):
    crawls = [
        crawl(9, "Alpha", at(days=2), current_ver="winner"),
        crawl(8, "Alpha", at(days=2), current_ver="loser"),
        crawl(1, "Alpha", at(days=4), removed=True),
        crawl(2, "Alpha", at(days=6), current_ver="winner"),
    ]
    reviews = [
        feed_review(day, "Alpha", at(days=day), day / 10) for day in (1, 2, 3, 4, 7)
    ]
    reviews += [*reviews, feed_review(0, "Alpha", None)]
    assert_rows(
        answer(queries.sentiment_by_version, app_feed=crawls, review_feed=reviews),
        [
            ("Alpha", None, 2, 0.25, at(days=1), at(days=4)),
            ("Alpha", "winner", 3, 0.4, at(days=2), at(days=7)),
        ],
    )


def test_cube_weights_rows_equally_and_counts_distinct_apps(answer):
    apps = [
        *[listing("Alpha", rating="4")] * 2,
        listing("Alpha", category="TOOLS;KIDS", app_type="Paid", rating="1"),
    ]
    apps += [listing("Beta", app_type="Paid", rating="NaN"), listing("Gap", price=None)]
    reviews = [
        review("Alpha", "1"),
        review("Alpha", "0"),
        review("Beta", "-0.5"),
        review("Beta", "NaN"),
    ]
    metrics_by_type = [
        ("Free", 2, 1, 4.0, 0.5),
        ("Paid", 2, 2, 1.0, 0.0),
        (None, 4, 2, 3.0, 0.25),
    ]
    expected = [
        (category, app_type, content_rating, *metrics)
        for category in ("TOOLS", None)
        for content_rating in ("Everyone", None)
        for app_type, *metrics in metrics_by_type
    ]
    assert_rows(
        answer(queries.catalogue_cube, apps=apps, app_reviews=reviews), expected
    )


def test_quartiles_interpolate_between_individual_reviews(answer):
    apps = [
        listing("Alpha", genres="Both;Both;Own"),
        listing("Alpha", genres="Own"),
        listing("Beta", genres="Both"),
    ]
    reviews = [
        review("Alpha", score) for score in ("0.1", "0.1001", "0.1001", "7", "NaN")
    ] + [review("Beta", "-1")]
    assert_rows(
        answer(
            queries.genre_polarity_quartiles,
            apps=apps,
            app_reviews=[*reviews, review("Unlisted")],
        ),
        [("Own", 4, 0.100075, 0.1001, 1.825075), ("Both", 5, 0.1, 0.1001, 0.1001)],
    )


def test_install_concentration_uses_max_installs_per_app(answer):
    installs = [("A", "10+"), ("B", "10"), ("C", "5+"), ("C", "80+"), ("D", "Free")]
    apps = [listing(app, installs=band) for app, band in installs] + [
        listing("A", category="NONE", installs="0")
    ]
    expected = [
        ("TOOLS", 3, 100, (-2 * 10 + 2 * 80) / 300, 0.8),
        ("NONE", 1, 0, None, None),
    ]
    assert_rows(answer(queries.install_concentration, apps=apps), expected)


def test_price_at_iqr_threshold_is_not_an_outlier(answer):
    # Q1 is EUR 0.90 and Q3 is EUR 1.80, so the outlier threshold (Q3 + 3 * IQR) is EUR 4.50, or USD 5.
    apps = [
        listing(f"App {index}", category=category, price=price)
        for category, max_price in (("ON", "$5"), ("OVER", "$5.01"))
        for index, price in enumerate(["0", "$1", "$1", "$2", "$2", max_price])
    ]
    assert_rows(
        answer(queries.price_outliers, apps=apps), [("OVER", "App 5", 4.51, 0.9, 1.8)]
    )


def test_low_review_count_shrinks_weighted_rating_towards_mean(answer):
    apps = [
        listing("Few", rating="5", reviews="0"),
        listing("Many", rating="4.5", reviews="300", category="PLAY;KIDS"),
        listing("Many", rating="5", reviews="299"),
        listing("Poor", rating="2.5", reviews="100"),
        listing("Even", rating="4", reviews="50"),
        listing("Unrated", rating="NaN"),
    ]
    assert_rows(
        answer(queries.weighted_rating_ranking, apps=apps).drop("rating", "reviews"),
        [
            ("Many", "PLAY", 4.375, 1, 1),
            ("Even", "TOOLS", 4.0, 2, 1),
            ("Few", "TOOLS", 4.0, 3, 2),
            ("Poor", "TOOLS", 3.25, 4, 3),
        ],
    )


def test_complaint_words_rank_by_genre_share_of_overall_count(answer):
    apps = [listing("Cards", genres="Cards"), listing("Tools")]
    reviews = [review("Cards", text="Rigged, RIGGED ads", sentiment="Negative")] * 5
    reviews += [review("Tools", text="ads", sentiment="Negative")] * 3
    reviews += [review("Tools", text="rigged", sentiment="negative")]
    reviews += [review("Unlisted", text="ads", sentiment="Negative")]
    expected = [("Cards", 1, "rigged", 5, 5, 1.0), ("Cards", 2, "ads", 5, 8, 0.625)]
    assert_rows(
        answer(queries.genre_complaint_words, apps=apps, app_reviews=reviews), expected
    )


def test_delivery_diff_flags_columns_whose_distinct_values_differ(answer):
    base_rows = [
        listing("Same", rating="1", price="$1"),
        listing("Same", rating="2", price="$2"),
    ]
    apps = [*base_rows, listing("Dropped"), listing("Changed"), listing(None)]
    incoming_rows = [
        base_rows[0] | {"price": "$2"},
        *[base_rows[1] | {"price": "$1"}] * 2,
        listing("Added"),
    ]
    incoming_rows += [
        listing("Changed"),
        listing("Changed", android_ver=None, category="PLAY"),
    ]
    lines = [
        "header",
        *(
            ",".join(f'"{value or ""}"' for value in row.values())
            for row in incoming_rows
        ),
    ]
    assert_rows(
        answer(
            queries.catalogue_delivery_diff,
            apps=apps,
            app_csv_lines=archived_lines({"new.csv": lines}),
        ),
        [
            ("Added", "added", []),
            ("Dropped", "dropped", []),
            ("Changed", "changed", ["category", "android_ver"]),
        ],
    )


def test_rising_word_must_exceed_overall_complaint_growth(answer):
    # Complaints double from 4 + 1 to 10, so the expected counts are 2 for "crash" and 10 for "slow".
    complaints = [(0, "slow")] * 4 + [(7, "slow crash crash")] * 8 + [(13, "slow")] * 2
    reviews = [
        feed_review(
            review_id,
            "Alpha",
            at(days=day),
            translated_review=text,
            sentiment="Negative",
        )
        for review_id, (day, text) in enumerate(complaints)
    ]
    rising_words_df = answer(queries.rising_complaint_words, review_feed=reviews * 2)
    assert_rows(
        rising_words_df, [(date(2024, 1, 8), 1, "crash", 8, 2.0, 6 / math.sqrt(2))]
    )
