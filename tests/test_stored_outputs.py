"""Tests for the output written by ingest, export and merge jobs, including after interruptions and reruns."""

from collections import Counter
from datetime import date

import pytest

from shelflens import queries
from shelflens.exports import by_genre
from shelflens.feeds import daily_table
from shelflens.feeds.history import ListingHistory
from shelflens.sources.feeds import unmerged_files
from shelflens.sources.schemas import LISTING_FIELDS
from tests.builders import (
    as_table,
    at,
    crawl,
    data_files,
    append_data_file,
    feed_review,
    listing,
    write_store,
)
from tests.comparison import assert_rows, select

parametrize_merge_queries = pytest.mark.parametrize(
    "query",
    [
        queries.catalogue_upsert,
        queries.incremental_sentiment_merge,
        queries.listing_history,
    ],
)


def test_quarantined_records_preserve_source_line(spark, awkward_dir, tmp_path):
    queries.catalogue_csv_ingest(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "landed_catalogue" / "table=quarantine")
    )
    expected_sql = "SELECT file_name, line_no, line_text FROM catalogue_lines WHERE is_record AND len(fields) <> 13"
    assert_rows(
        quarantine_df.select("file_name", "line_no", "line_text"),
        select(awkward_dir, expected_sql),
    )


def test_each_listing_is_written_once_to_valid_or_quarantine_table(
    spark, awkward_dir, tmp_path
):
    queries.catalogue_validation(spark, awkward_dir, str(tmp_path))
    table_paths = [
        str(tmp_path / "validated_catalogue" / f"table={name}")
        for name in ("valid", "quarantine")
    ]
    assert_rows(
        spark.read.parquet(*table_paths).select(*LISTING_FIELDS),
        select(awkward_dir, "SELECT * FROM apps"),
    )


def test_each_genre_partition_can_be_read_independently(spark, awkward_dir, tmp_path):
    genre_counts = Counter(
        row.genre
        for row in queries.genre_partitioned_export(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    )
    path = tmp_path / by_genre.FOLDER
    assert len(list(path.glob("genre_folder=*"))) == len(genre_counts)
    for genre in ("", "Tools", "tools", "01", "a/b=c%20", "😀"):
        assert (
            by_genre.read_genre_export(spark, str(path), genre).count()
            == genre_counts[genre]
            > 0
        )


def test_file_is_reprocessed_only_until_merge_succeeds(spark, tmp_path):
    def open_unmerged_feed():
        return unmerged_files(
            spark, str(tmp_path), "review_feed", str(tmp_path / "job")
        )

    for review_id in (1, 2):
        append_data_file(
            tmp_path, "review_feed", [feed_review(review_id, "Alpha", at())]
        )
        with pytest.raises(RuntimeError), open_unmerged_feed():
            raise RuntimeError("failed on purpose")
        with open_unmerged_feed() as feed_df:
            assert_rows(feed_df.select("review_id"), [(review_id,)])


def test_late_arriving_crawl_does_not_restore_deleted_app(spark, tmp_path):
    crawls = [
        crawl(1, "Gone", at(days=9), removed=True),
        crawl(2, "Gone", at(days=8), received_at=at(days=40)),
    ]
    store = write_store(
        tmp_path,
        apps=[listing("Gone"), listing("Kept"), listing("Kept")],
        app_feed=crawls,
    )
    assert_rows(
        queries.catalogue_upsert(spark, store).select("app", "crawl_id"),
        [("Kept", None)] * 2,
    )


def test_late_arriving_crawl_splits_validity_period_and_duplicates_are_ignored(
    spark, tmp_path
):
    initial_df = as_table(
        spark,
        "app_feed",
        [crawl(1, "Alpha", at(days=1)), crawl(3, "Alpha", at(days=3))],
    )
    late_df = as_table(spark, "app_feed", [crawl(2, "Alpha", at(days=2), price="$1")])
    history = ListingHistory(spark, str(tmp_path))
    for version, crawls_df in enumerate([initial_df, late_df, initial_df]):
        history.merge(version, crawls_df)
    assert_rows(
        history.periods.read().select("valid_from", "valid_to", "price", "crawl_count"),
        [
            (at(days=1), at(days=2), "0", 1),
            (at(days=2), at(days=3), "$1", 1),
            (at(days=3), None, "0", 1),
        ],
    )


def test_backfill_overwrites_only_affected_partitions(spark, tmp_path):
    cutoff, path = at(days=10), tmp_path / "days"
    reviews = [
        feed_review(1, "Alpha", at(days=0), 0.5),
        feed_review(2, "Alpha", at(days=1), 1.0),
        feed_review(3, "Beta", at(days=1), 0.0, received_at=cutoff),
    ]
    feed_df = as_table(spark, "review_feed", reviews)
    daily_table.build_daily_table(feed_df, cutoff, str(path))
    unaffected_files = data_files(path / "posted_day=2024-01-01")
    for _ in range(2):
        daily_table.backfill_daily_table(feed_df, cutoff, str(path))
        expected = [(date(2024, 1, 1), 1, 1, 0.5, 0), (date(2024, 1, 2), 2, 2, 0.5, 1)]
        assert_rows(daily_table.read_daily_table(spark, str(path)), expected)
    assert (
        unaffected_files
        and data_files(path / "posted_day=2024-01-01") == unaffected_files
    )
