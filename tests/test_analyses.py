"""Tests for the analyses with the least obvious rules, using examples small enough to verify by hand."""

from datetime import date

from shelflens.feeds.life_cycle import (
    find_fastest_growing_apps,
    compute_survival_curves,
)
from shelflens.feeds.shifts import detect_sentiment_shifts
from shelflens.feeds.snapshots import compute_monthly_genre_metrics
from shelflens.quality.repair import repair_listings
from shelflens.reviews.reliability import most_influential_apps, shrink_averages
from shelflens.sources.schemas import LISTING_FIELDS
from tests.builders import as_table, at, crawl, feed_review, listing, review
from tests.comparison import assert_rows


def test_repair_normalises_malformed_values_and_preserves_ambiguous_ones(spark):
    # These values are intentionally malformed.
    repairs = {
        "rating": {"4,3": "4.3", "n/a": None},
        "reviews": {"1,340": "1340", "2.5M": "2500000", "1,34": None},
        "app_size": {
            "12 MB": "12M",
            "7MM": "7M",
            "33m": "33M",
            "1,010K": "1010K",
            "M": None,
        },
        "app_type": {"free": "Free", "0": None},
        "price": {
            "US$3.5": "$3.5",
            "2.99$": "$2.99",
            "$1,099.00": "$1099.00",
            "€1.99": None,
        },
        "last_updated": dict.fromkeys(
            ["2023-03-07", "Mar 7, 2023", "march 07, 2023", "7 March 2023"],
            "March 7, 2023",
        )
        | {"February 30, 2023": None, "March 07, 2023": None},
    }
    cases = [
        (field, raw, canonical)
        for field, variants in repairs.items()
        for raw, canonical in variants.items()
    ]
    apps = as_table(
        spark, "apps", [listing("Alpha", **{field: raw}) for field, raw, _ in cases]
    )
    expected = [
        (
            *listing("Alpha", **{field: canonical or raw}).values(),
            [field] if canonical else [],
        )
        for field, raw, canonical in cases
    ]
    assert_rows(repair_listings(apps), expected)


def test_repair_imputes_most_common_genre_category_when_columns_are_shifted(spark):
    original = listing("Shifted", category="PLAY", genres="Cards;Tools")
    shifted = dict(
        zip(
            LISTING_FIELDS,
            (value for field, value in original.items() if field != "category"),
        )
    )
    other_listings = [
        listing("Other", category=category, genres="Cards")
        for category in ("PLAY", "PLAY;KIDS", "KIDS")
    ]
    repaired_df = repair_listings(
        as_table(
            spark,
            "apps",
            [shifted, *other_listings, listing("Cut off", android_ver=None)],
        )
    )
    assert_rows(
        repaired_df.filter("size(repairs) > 0"), [(*original.values(), ["shifted"])]
    )


def test_averages_shrink_by_noise_fraction_of_variance(spark):
    # Within-app variance is 0.08. The variance of the app means is 0.32, of which 0.08 / 2 is sampling noise.
    polarities_by_app = {
        "Liked": ["0.2", "0.6", "nan", "7"],
        "Disliked": ["-0.2", "-0.6"],
    }
    reviews = [
        review(app, polarity)
        for app, polarities in polarities_by_app.items()
        for polarity in polarities
    ]
    std_error = (0.28 / 8) ** 0.5
    expected = [
        ("Liked", 2, 0.4, 7 / 8, 0.35, std_error),
        ("Disliked", 2, -0.4, 7 / 8, -0.35, std_error),
    ]
    assert_rows(shrink_averages(as_table(spark, "app_reviews", reviews)), expected)


def test_no_shrinkage_when_within_app_variance_is_unknown(spark):
    reviews = as_table(
        spark, "app_reviews", [review("Alpha", "0.5"), review("Beta", "-1")]
    )
    assert_rows(
        shrink_averages(reviews),
        [("Alpha", 1, 0.5, 1.0, 0.5, None), ("Beta", 1, -1.0, 1.0, -1.0, None)],
    )


def test_most_influential_app_in_genre_ranks_first(spark):
    apps = as_table(
        spark, "apps", [listing("Giant", genres="Tools;Own"), listing("Small")]
    )
    reviews = as_table(
        spark, "app_reviews", [review("Giant", "1")] * 3 + [review("Small", "0")]
    )
    expected = [
        ("Tools", 1, "Giant", 3, 0.75, 0.75, 0.0),
        ("Tools", 2, "Small", 1, 0.25, 0.75, 1.0),
    ]
    assert_rows(most_influential_apps(apps, reviews), expected)


def test_survival_curves_censor_apps_that_are_no_longer_crawled(spark):
    crawls = [crawl(i, app, at(days=1)) for i, app in enumerate("ABCD")]
    crawls += [
        crawl(4, "A", at(days=0), removed=True),
        crawl(5, "A", at(days=3), removed=True),
        crawl(6, "A", at(days=9)),
        crawl(7, "B", at(days=4)),
        crawl(8, "C", at(days=6), removed=True),
        crawl(9, "D", at(days=6)),
    ]
    expected = [
        ("TOOLS", 2, 1, 0, 4, 0.75),
        ("TOOLS", 3, 0, 1, 3, 0.75),
        ("TOOLS", 5, 1, 1, 2, 0.375),
    ]
    assert_rows(compute_survival_curves(as_table(spark, "app_feed", crawls)), expected)


def test_small_vote_gain_from_zero_does_not_rank_as_fastest_growth(spark):
    growth_by_app = {
        "Tiny": (0, 5, 20),
        "Rising": (900, 1900, 20),
        "Falling": (50, 40, 20),
        "Just seen": (0, 900, 2),
    }
    crawls = [
        crawl(
            2 * i + crawl_index,
            app,
            at(days=crawl_index * days),
            reviews=str(votes[crawl_index]),
        )
        for i, (app, (*votes, days)) in enumerate(growth_by_app.items())
        for crawl_index in range(2)
    ]
    expected = [
        ("TOOLS", 1, "Rising", 900, 1900, 20, 0.05),
        ("TOOLS", 2, "Tiny", 0, 5, 20, 0.0025),
    ]
    assert_rows(
        find_fastest_growing_apps(as_table(spark, "app_feed", crawls)), expected
    )


def test_detects_level_shifts_and_ignores_oscillations(spark):
    polarities_by_app = {
        "Spoilt": [0.5] * 18 + [-0.5] * 18,
        "Moody": [0.5, -0.5] * 18,
        "Steady": [0.1] * 36,
    }
    events = [
        (app, day, polarity)
        for app, polarities in polarities_by_app.items()
        for day, polarity in enumerate(polarities)
    ]
    feed = [
        feed_review(i, app, at(days=day), polarity)
        for i, (app, day, polarity) in enumerate(events)
    ]
    expected = [("Spoilt", date(2024, 1, 19), 18, 0.5, 18, -0.5, -6.0)]
    assert_rows(detect_sentiment_shifts(as_table(spark, "review_feed", feed)), expected)


def test_monthly_metrics_include_months_without_crawls(spark):
    crawls = as_table(
        spark,
        "app_feed",
        [crawl(1, "Alpha", at(days=0)), crawl(2, "Alpha", at(days=70))],
    )
    review_rows = [
        feed_review(1, "Alpha", at(days=40), 1.0),
        feed_review(2, "Alpha", at(days=99), 0.0),
    ]
    reviews = as_table(spark, "review_feed", review_rows)
    monthly_df = compute_monthly_genre_metrics(crawls, reviews).select(
        "month", "average_sentiment_polarity"
    )
    assert_rows(
        monthly_df,
        [
            (date(2024, month, 1), mean)
            for month, mean in enumerate([None, 1.0, 1.0, 0.5], 1)
        ],
    )


def test_monthly_metrics_forward_fill_listing_until_next_crawl(spark):
    crawls = [
        crawl(1, "Alpha", at(days=0), rating="4.0"),
        crawl(2, "Beta", at(days=40), rating="NaN"),
        crawl(3, "Alpha", at(days=70), removed=True),
    ]
    reviews = [
        feed_review(1, "Alpha", at(days=30), 1.0),
        feed_review(2, "Alpha", at(days=31), 0.0),
    ]
    assert_rows(
        compute_monthly_genre_metrics(
            as_table(spark, "app_feed", crawls), as_table(spark, "review_feed", reviews)
        ),
        [
            (date(2024, 1, 1), "Tools", 1, 1, 4.0, 1.0),
            (date(2024, 2, 1), "Tools", 2, 1, 4.0, 0.5),
            (date(2024, 3, 1), "Tools", 1, 0, None, None),
        ],
    )
