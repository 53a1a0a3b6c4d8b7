"""Tests for streaming jobs under restarts, duplicate deliveries and out-of-order data."""

import math
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelflens import queries
from shelflens.sources.csv_files import read_csv_stream
from shelflens.sources.feeds import read_feed_stream
from shelflens.sources.schemas import RAW_LISTING
from shelflens.streaming import (
    app_sentiment,
    catalogue_files,
    daily_genres,
    genre_metrics,
    negative_bursts,
    removals,
)
from shelflens.streaming.__main__ import main
from shelflens.streaming.runtime import apply_updates, await_all
from tests.awkward_store import CATALOGUE_HEADER, generate_edge_case_tables
from tests.builders import (
    as_table,
    at,
    crawl,
    append_data_file,
    feed_review,
    listing,
    write_store,
)
from tests.comparison import NAN, assert_matches_statement, assert_rows
from tests.interruptions import stopped_at_commit


def remove_last_batch_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commit_log_dir in output_dir.rglob("commits"):
        batch_ids = {
            file: int(file.name.strip(".").partition(".")[0])
            for file in commit_log_dir.iterdir()
        }
        for file, batch_id in batch_ids.items():
            if batch_id == max(batch_ids.values()):
                file.unlink()


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "query",
    [
        queries.stream_app_sentiment,
        queries.stream_best_apps,
        queries.stream_genre_metrics,
        queries.stream_daily_genre_sentiment,
        queries.stream_review_archive,
        queries.stream_negative_bursts,
        queries.stream_reviews_around_removal,
    ],
)
def test_out_of_order_data_and_batch_replay_do_not_affect_results(
    spark, awkward_dir, tmp_path, query
):
    data_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    for run_index in range(2):
        for table_name, rows in generate_edge_case_tables().items():
            if table_name.endswith("_feed"):
                append_data_file(data_dir, table_name, rows[run_index::2])
            elif table_name == "apps":
                append_data_file(data_dir, table_name, rows)
        remove_last_batch_commits(output_dir)
        result_df = query(spark, str(data_dir), str(output_dir))
    assert_matches_statement(result_df, query, awkward_dir)


@pytest.mark.parametrize(
    ("query", "commit"),
    [
        (queries.stream_genre_metrics, 6),
        (queries.stream_negative_bursts, 5),
        (queries.stream_reviews_around_removal, 6),
    ],
)
def test_recovers_from_crash_between_table_commits_in_one_batch(
    spark, awkward_dir, tmp_path, query, commit
):
    with stopped_at_commit(commit):
        query(spark, awkward_dir, str(tmp_path))
    assert_matches_statement(
        query(spark, awkward_dir, str(tmp_path)), query, awkward_dir
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_heavily_duplicated_review_is_archived_once(spark, awkward_dir, tmp_path):
    reviews = generate_edge_case_tables()["review_feed"]
    query = queries.stream_review_archive
    data_dir = write_store(tmp_path, review_feed=reviews + reviews[:1] * 1000)
    assert_matches_statement(query(spark, data_dir), query, awkward_dir)


def test_catalogue_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    csv_line = ",".join(f'"{value}"' for value in listing("Alpha").values())
    for file_name in ("monday.csv", "tuesday.csv"):
        (input_dir / file_name).write_text(f"{CATALOGUE_HEADER}\n{csv_line}\n")
        remove_last_batch_commits(output_dir)
        await_all(
            catalogue_files.start(
                read_csv_stream(spark, str(input_dir), RAW_LISTING), str(output_dir)
            )
        )
    ingested_df = catalogue_files.read(spark, str(output_dir))
    assert_rows(
        ingested_df.select("file_name", "app"),
        [("monday.csv", "Alpha"), ("tuesday.csv", "Alpha")],
    )


def test_late_review_merges_two_bursts(spark, tmp_path):
    def ingest_and_read_bursts(minutes: list[int]):
        reviews = [
            feed_review(minute, "Alpha", at(minutes=minute), -0.5) for minute in minutes
        ]
        stream = read_feed_stream(
            spark, append_data_file(tmp_path, "review_feed", reviews), "review_feed"
        )
        await_all(negative_bursts.start(stream, str(tmp_path / "output")))
        return negative_bursts.read(spark, str(tmp_path / "output")).select(
            "started_at", "ended_at", "review_count"
        )

    initial_df = ingest_and_read_bursts([*range(5), *range(64, 69)])
    assert_rows(
        initial_df,
        [(at(minutes=0), at(minutes=4), 5), (at(minutes=64), at(minutes=68), 5)],
    )
    assert_rows(ingest_and_read_bursts([34, 99]), [(at(minutes=0), at(minutes=68), 11)])
    final_df = ingest_and_read_bursts([*range(129, 133)])
    assert_rows(
        final_df,
        [(at(minutes=0), at(minutes=68), 11), (at(minutes=99), at(minutes=132), 5)],
    )


def test_genre_change_or_removal_retracts_app_from_previous_genres(spark, tmp_path):
    reviews = [
        feed_review(1, "Moved", at(days=1)),
        feed_review(2, "Removed", at(days=1)),
    ]
    review_stream = read_feed_stream(
        spark, append_data_file(tmp_path, "review_feed", reviews), "review_feed"
    )

    def ingest_and_read_genres(*crawls: dict):
        crawl_stream = read_feed_stream(
            spark, append_data_file(tmp_path, "app_feed", list(crawls)), "app_feed"
        )
        await_all(
            genre_metrics.start(crawl_stream, review_stream, str(tmp_path / "output"))
        )
        return genre_metrics.read(spark, str(tmp_path / "output")).select(
            "genre", "count"
        )

    assert_rows(
        ingest_and_read_genres(
            crawl(1, "Moved", at(days=1)), crawl(2, "Removed", at(days=1))
        ),
        [("Tools", 2)],
    )
    updates = crawl(3, "Moved", at(days=2), genres="Cards"), crawl(
        4, "Removed", at(days=2), removed=True
    )
    assert_rows(ingest_and_read_genres(*updates), [("Cards", 1)])


def test_retracted_nan_or_extreme_rating_does_not_corrupt_mean(spark, tmp_path):
    reviews = [feed_review(1, "Steady", at(), 0.1), feed_review(2, "Wild", at(), None)]
    review_stream = read_feed_stream(
        spark, append_data_file(tmp_path, "review_feed", reviews), "review_feed"
    )
    append_data_file(tmp_path, "app_feed", [crawl(0, "Steady", at(), rating="4.1")])
    for day, (rating, mean) in enumerate(
        [("NaN", NAN), ("2e300", 1e300), ("1e999", math.inf), ("3.1", 3.6)], 1
    ):
        feed_dir = append_data_file(
            tmp_path, "app_feed", [crawl(day, "Wild", at(days=day), rating=rating)]
        )
        crawl_stream = read_feed_stream(spark, feed_dir, "app_feed")
        await_all(
            genre_metrics.start(crawl_stream, review_stream, str(tmp_path / "out"))
        )
        assert_rows(
            genre_metrics.read(spark, str(tmp_path / "out")), [("Tools", 2, mean, 0.1)]
        )


def test_feed_stream_drops_duplicates_before_shuffle(spark, tmp_path):
    batch_sizes = []
    feed_dir = append_data_file(
        tmp_path, "review_feed", [feed_review(1, "Alpha", at())] * 5000
    )
    stream = read_feed_stream(spark, feed_dir, "review_feed")
    await_all(
        apply_updates(
            stream,
            lambda _, df: batch_sizes.append(df.count()),
            str(tmp_path / "checkpoint"),
            None,
        )
    )
    assert batch_sizes == [1]


def test_removal_review_pair_is_stored_once_regardless_of_arrival_order(
    spark, tmp_path, capsys
):
    def ingest_and_read_pairs(crawls: list[dict], reviews: list[dict]):
        feeds = {"app_feed": crawls, "review_feed": reviews}
        streams = (
            read_feed_stream(spark, append_data_file(tmp_path, name, rows), name)
            for name, rows in feeds.items()
        )
        await_all(removals.start(*streams, str(tmp_path / "output")))
        return removals.read(spark, str(tmp_path / "output")).select(
            "crawl_id", "review_id"
        )

    first, second = (
        crawl(crawl_id, "Alpha", at(days=day), removed=True)
        for crawl_id, day in ((1, 7), (2, 70))
    )
    boundary, early, late, out_of_range = (
        feed_review(review_id, "Alpha", posted_at)
        for review_id, posted_at in enumerate(
            [at(days=0), at(days=63), at(days=14), at(days=14, microseconds=1)]
        )
    )
    assert_rows(ingest_and_read_pairs([first], [boundary, early]), [(1, 0)])
    assert_rows(
        ingest_and_read_pairs([first, second], [boundary, late, late, out_of_range]),
        [(1, 0), (2, 1), (1, 2)],
    )

    removals.filter_adjacent_periods(
        removals.open_arrival_log(spark, str(tmp_path / "output")).read(), 1
    ).explain("formatted")
    assert "PartitionFilters: [period" in capsys.readouterr().out


def test_reviews_over_a_week_late_are_routed_to_late_table_once(spark, tmp_path):
    on_time = feed_review(1, "Alpha", at(days=1), received_at=at(days=8))
    late = feed_review(
        2, "Alpha", at(days=1), received_at=at(days=8) + timedelta(microseconds=1)
    )
    feed_dir = append_data_file(tmp_path, "review_feed", [on_time, late, late])
    output_dir = str(tmp_path / "output")
    apps_df = as_table(spark, "apps", [listing("Alpha")])
    await_all(
        *daily_genres.start(
            read_feed_stream(spark, feed_dir, "review_feed"), apps_df, output_dir
        )
    )
    assert_rows(
        daily_genres.read(spark, output_dir).select("genre", "review_count"),
        [("Tools", 1)],
    )
    assert_rows(
        daily_genres.read_late_reviews(spark, output_dir).select("review_id"), [(2,)]
    )


def test_cli_processes_new_files_and_logs_batch_progress(spark, tmp_path, caplog):
    first = feed_review(1, "Alpha", at(), 1.0)
    second = feed_review(2, "Alpha", None, 0.0)
    for reviews in ([first], [first, second]):
        main(
            [
                "app_sentiment",
                append_data_file(tmp_path, "review_feed", reviews),
                str(tmp_path),
            ]
        )
    assert_rows(
        app_sentiment.read(spark, str(tmp_path / "live_app_sentiment")),
        [("Alpha", 2, 0.5)],
    )
    assert "batch 1: 2 rows" in caplog.text


def test_query_failure_stops_other_active_query(spark, tmp_path):
    def fail_batch(batch_id, batch_df):
        raise RuntimeError("failed on purpose")

    stream = read_feed_stream(
        spark,
        append_data_file(tmp_path, "review_feed", [feed_review(1, "Alpha", at())]),
        "review_feed",
    )
    healthy_query = apply_updates(
        stream, lambda batch_id, batch_df: None, str(tmp_path / "endless"), "1 second"
    )
    with pytest.raises(StreamingQueryException, match="failed on purpose"):
        await_all(
            healthy_query,
            apply_updates(stream, fail_batch, str(tmp_path / "failing"), "1 second"),
        )
    assert not healthy_query.isActive
