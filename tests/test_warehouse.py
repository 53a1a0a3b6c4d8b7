"""Tests for quality-gated publishing, the star schema and the review store, using synthetic data and reruns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelflens import queries
from shelflens.warehouse.maintenance import ReviewStore
from shelflens.warehouse.publishing import PublishedCatalogue
from shelflens.warehouse.star_schema import IntegrityError, ReviewWarehouse
from tests.awkward_store import CATALOGUE_HEADER
from tests.builders import (
    archived_lines,
    as_frame,
    at,
    crawl,
    data_files,
    feed_review,
    listing,
    review,
    write_store,
)
from tests.comparison import assert_matches_statement, assert_rows


def build_listing_csv_line(app: str, rating: str = "4.5") -> str:
    return ",".join(f'"{value}"' for value in listing(app, rating=rating).values())


def read_review_ids_from_all_files(root_dir: Path) -> list[int]:
    tables = (pq.ParquetFile(file).read() for file in data_files(root_dir))
    return sorted(
        row["review_id"]
        for table in tables
        for row in table.to_pylist()
        if "review_id" in row
    )


def test_only_files_passing_audit_are_published_in_arrival_order(spark, tmp_path):
    files = {
        "a.csv": [
            CATALOGUE_HEADER,
            *[build_listing_csv_line("Alpha", "2")] * 19,
            "just enough",
        ],
        "b.csv": [
            CATALOGUE_HEADER,
            build_listing_csv_line("Alpha", "1"),
            build_listing_csv_line("Beta", "1"),
        ],
        "c.csv": [
            CATALOGUE_HEADER,
            *[build_listing_csv_line("Alpha", "9")] * 18,
            "one too many",
        ],
        "d.csv": ["Title", build_listing_csv_line("Alpha", "9")],
        "e.csv": [CATALOGUE_HEADER, "  "],
    }
    receipts = [{"receipt_id": 1, "file_name": "b.csv", "received_at": at()}]
    for run, new_files in enumerate(
        [{}, {"0.csv": [CATALOGUE_HEADER, build_listing_csv_line("Beta", "3")]}]
    ):
        data_dir = write_store(
            tmp_path / str(run),
            app_csv_lines=archived_lines(files | new_files),
            csv_receipts=receipts,
        )
        history_df = queries.gated_catalogue_publish(spark, data_dir, str(tmp_path))
    expected_history = [
        ("Alpha", 1, 2),
        ("Beta", 1, 3),
        *[("Alpha", 2, None)] * 19,
        ("Beta", 3, None),
    ]
    assert_rows(
        history_df.select("app", "from_version", "to_version"), expected_history
    )

    catalogue = PublishedCatalogue(spark, str(tmp_path / "published_catalogue"))
    assert_rows(catalogue.as_of(0), [])
    assert_rows(
        catalogue.as_of(2).select("app", "rating").distinct(),
        [("Alpha", "2"), ("Beta", "1")],
    )
    failed_df = (
        catalogue.audits.read()
        .filter("NOT passed")
        .select("file_name", "record_count", "sound_count", "reason")
    )
    expected_failures = [
        ("c.csv", 19, 18, "too_few_sound_records"),
        ("d.csv", 1, 1, "unexpected_header"),
    ]
    assert_rows(failed_df, [*expected_failures, ("e.csv", 0, 0, "no_records")])
    assert_rows(
        catalogue.quarantine.read().groupBy("file_name").count(),
        [("a.csv", 1), ("c.csv", 19), ("d.csv", 1)],
    )


def test_incremental_load_preserves_keys_and_facts_and_orphan_key_is_detected(
    spark, tmp_path
):
    tables = {
        "apps": [listing("Beta", genres="b;;a")],
        "app_reviews": [review("Beta", "1"), review(None, "nan")] * 2,
    }
    first = feed_review(1, "Beta", at(), 0.25)
    second = feed_review(2, "Alpha", None, -1.0)
    queries.review_warehouse_load(
        spark, write_store(tmp_path / "1", **tables, review_feed=[first]), str(tmp_path)
    )
    files_before = data_files(tmp_path / "review_warehouse")
    updated_data_dir = write_store(
        tmp_path / "2", **tables, review_feed=[first, second, second]
    )
    assert_rows(
        queries.review_warehouse_load(spark, updated_data_dir, str(tmp_path)),
        [
            (None, 1, 1, [], 2, 0, None),
            ("Beta", 2, 1, ["", "a", "b"], 2, 1, 0.75),
            ("Alpha", 3, 2, [], 0, 1, -1.0),
        ],
    )
    assert files_before.items() < data_files(tmp_path / "review_warehouse").items()

    warehouse = ReviewWarehouse(spark, str(tmp_path / "review_warehouse"))
    assert "app" not in warehouse.facts.read().columns
    warehouse.bridge.append(
        2, as_frame(spark, "app_key long, genre_key long", [(2, 99)])
    )
    with pytest.raises(IntegrityError, match="1 values of genre_key"):
        warehouse.check_integrity()


def test_maintenance_purges_reviews_from_all_files_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    reviews = [feed_review(day, "Back", at(days=day)) for day in (1, 8, 15, 65)]
    reviews += [
        feed_review(100, "Gone", at(days=2)),
        feed_review(101, "Gone", at(days=40)),
        feed_review(0, None, None),
    ]
    crawls = [
        crawl(1, "Gone", at(), removed=True),
        crawl(2, "Back", at(), removed=True),
        crawl(3, "Back", at()),
    ]
    data_dir = write_store(tmp_path / "in", review_feed=reviews * 2, app_feed=crawls)
    store_dir = tmp_path / "review_store"
    queries.review_store_maintenance(spark, data_dir, str(tmp_path))
    assert read_review_ids_from_all_files(store_dir) == [0, 1, 8, 15, 65]
    report_df = ReviewStore(spark, str(store_dir)).reports.read()
    metrics_df = report_df.select(
        "posted_month", "erased_count", "files_before", "files_after", "rewritten"
    )
    unchanged_partitions = [("2024-03", 0, 1, 1, False), ("undated", 0, 1, 1, False)]
    assert_rows(
        metrics_df,
        [("2024-01", 1, 3, 1, True), ("2024-02", 1, 1, 1, True), *unchanged_partitions],
    )

    files_before = data_files(store_dir / "reviews")
    crawls_only_dir = write_store(tmp_path / "later", app_feed=crawls)
    assert (
        queries.review_store_maintenance(spark, crawls_only_dir, str(tmp_path)).count()
        == 5
    )
    assert data_files(store_dir / "reviews") == files_before


def test_compaction_respects_target_file_size_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    query = queries.review_store_maintenance
    table_dir = tmp_path / "review_store" / "reviews"
    assert_matches_statement(
        query(spark, sample_dir, str(tmp_path), target_bytes=20_000), query, sample_dir
    )
    files = data_files(table_dir)
    assert (
        len({file.parent for file in files}) < len(files)
        and max(file.stat().st_size for file in files) <= 20_000
    )
    query(spark, sample_dir, str(tmp_path), target_bytes=20_000)
    assert data_files(table_dir) == files
