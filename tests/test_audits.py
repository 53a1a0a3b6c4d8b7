"""Tests for the name, delivery and crawl audits, using synthetic rows with hand-computed results."""

from itertools import combinations

from shelflens import queries
from shelflens.sources.schemas import LISTING_FIELDS
from tests.builders import (
    archived_lines,
    at,
    crawl,
    feed_review,
    listing,
    review,
    write_store,
)
from tests.comparison import assert_rows, collect_rows


def to_csv_lines(*records: dict) -> list[str]:
    return [
        "header",
        *(
            ",".join(f'"{value or ""}"' for value in record.values())
            for record in records
        ),
    ]


def test_reconciles_only_unambiguous_misspellings(spark, tmp_path):
    apps = [listing(name) for name in ("Chess", "Chess", "Map", "Mat", None)]
    polarities = {
        "Chess": "1",
        "chess ": "0.5",
        "Ches": "0",
        "Chesss": "nan",
        "Mad": "1",
        "Maps": "-1",
        None: "1",
    }
    store = write_store(
        tmp_path, apps=apps, app_reviews=[review(*pair) for pair in polarities.items()]
    )
    assert_rows(
        queries.reconciled_app_sentiment(spark, store),
        [("Chess", 1, 2, 1.0, 0.5), ("Map", 0, 1, None, -1.0)],
    )


def test_maps_rare_spellings_to_most_common_variant(spark, tmp_path):
    apps = [
        listing("chess"),
        listing("chess"),
        listing(" Chess", category="tools", genres="Cards; Tools"),
        {},
    ]
    expected = [
        ("app", " Chess", 1, "chess", 2),
        ("category", "tools", 1, "TOOLS", 2),
        ("genres", " Tools", 1, "Tools", 2),
    ]
    assert_rows(
        queries.spelling_variants(spark, write_store(tmp_path, apps=apps)), expected
    )


def test_funnel_reports_first_stage_that_drops_a_listing(spark, tmp_path):
    listings = [listing(app) for app in ("Fine", "Unreviewed", "Rejected", "Spoilt")]
    listings += [
        listing("Fine", rating="NaN"),
        listing("Fine", price=None),
        listing("Fine", genres=None),
    ]
    reviews = [review("Fine"), review("Rejected", "nan"), review("Spoilt", "NaN")]
    store = write_store(
        tmp_path,
        app_csv_lines=archived_lines({"apps.csv": to_csv_lines(*listings)}),
        review_csv_lines=archived_lines({"reviews.csv": to_csv_lines(*reviews)}),
    )
    expected = [("Tools", 6, 1, 1, 1, 3, 1, 1), (None, 1, 1, 0, 0, 0, 0, 0)]
    assert_rows(queries.genre_metrics_funnel(spark, store), expected)


def test_final_funnel_stage_matches_published_metrics(spark, sample_dir):
    funnel = queries.genre_metrics_funnel(spark, sample_dir).filter(
        "published_count > 0"
    )
    metrics = queries.genre_metrics_export(spark, sample_dir)
    assert_rows(
        funnel.selectExpr(
            "genre",
            "published_count",
            "nan_rating_count > 0",
            "nan_sentiment_count > 0",
        ),
        collect_rows(
            metrics.selectExpr(
                "genre",
                "count",
                "isnan(average_rating)",
                "isnan(average_sentiment_polarity)",
            )
        ),
    )


def test_redelivered_file_has_no_new_records(spark, tmp_path):
    lines = to_csv_lines(
        review("Stored"), review(None), review(None), review("Alpha", text="nan")
    )
    deliveries = archived_lines(
        {"1.csv": lines, "2.csv": lines, "3.csv": to_csv_lines()}
    )
    existing_reviews = [review("Stored")] * 2
    receipts = [{"receipt_id": 1, "file_name": "2.csv", "received_at": at()}]
    store = write_store(
        tmp_path,
        app_reviews=existing_reviews,
        review_csv_lines=deliveries,
        csv_receipts=receipts,
    )
    expected = [("2.csv", 4, 1, 1, 0, 1, 1), ("1.csv", 4, 1, 1, 2, 0, 0)]
    assert_rows(queries.review_delivery_overlap(spark, store), expected)


def test_recrawl_queue_prioritises_negative_reviews_since_last_crawl(spark, tmp_path):
    crawls = [crawl(1, "Disliked", at(days=1)), crawl(2, "Fresh", at(days=3))]
    app_polarities = [
        ("Disliked", -0.5),
        ("Uncrawled", 0.5),
        ("Uncrawled", None),
        ("Fresh", -1.0),
        (None, -1.0),
    ]
    reviews = [
        feed_review(i, app, at(days=3), polarity)
        for i, (app, polarity) in enumerate(app_polarities)
    ]
    queue = queries.recrawl_queue(
        spark, write_store(tmp_path, app_feed=crawls, review_feed=reviews * 2)
    )
    assert_rows(
        queue,
        [
            (1, "Disliked", at(days=1), 1, 1, at(days=3)),
            (2, "Uncrawled", None, 2, 0, at(days=3)),
        ],
    )


def test_compares_each_crawl_with_previous_complete_crawl(spark, tmp_path):
    crawls = [
        crawl(1, "Alpha", at(days=1)),
        crawl(2, "Alpha", at(days=2), removed=True),
        crawl(3, "Alpha", at(days=3), reviews="99", current_ver="2.0"),
        crawl(
            4,
            "Alpha",
            at(days=3),
            reviews="few",
            installs="500+",
            last_updated="March 6, 2023",
        ),
    ]
    expected = [
        (3, "Alpha", at(days=3), 1, ["votes_fell", "version_without_update"]),
        (4, "Alpha", at(days=3), 3, ["installs_fell", "update_went_back"]),
    ]
    assert_rows(
        queries.contradictory_crawls(spark, write_store(tmp_path, app_feed=crawls * 2)),
        expected,
    )


def test_placeholder_version_is_not_flagged_as_contradictory(spark, tmp_path):
    crawls = [
        crawl(day, "Alpha", at(days=day), current_ver=version)
        for day, version in enumerate(["1.0", "NaN", "1.0"])
    ]
    assert_rows(
        queries.contradictory_crawls(spark, write_store(tmp_path, app_feed=crawls)), []
    )


def test_detects_drift_when_any_two_fields_are_swapped(spark, tmp_path):
    baseline = listing("Photo Editor")
    swaps = {
        f"{left} {right}": {left: baseline[right], right: baseline[left]}
        for left, right in combinations(LISTING_FIELDS, 2)
    }
    new_listing = listing(
        "Card Game",
        reviews="7",
        app_size="3M",
        last_updated="May 19, 2024",
        current_ver="12.5",
    )
    files = {name: to_csv_lines(baseline | swap) for name, swap in swaps.items()} | {
        "new values": to_csv_lines(new_listing)
    }
    store = write_store(tmp_path, apps=[baseline], app_csv_lines=archived_lines(files))
    drift_rows = (
        queries.catalogue_delivery_drift(spark, store).filter("distance > 0").collect()
    )
    assert {row.file_name for row in drift_rows} == swaps.keys()
    assert all(row.column_name in swaps[row.file_name] for row in drift_rows)
