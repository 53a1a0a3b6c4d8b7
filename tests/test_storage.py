"""Tests for temporary storage and incrementally updated tables."""

from pathlib import Path

import pytest

from shelflens import settings
from shelflens.storage.batch_log import BatchLog
from shelflens.storage.folders import materialize, temporary_folder, write_once
from shelflens.storage.keyed_table import KeyedTable
from tests.builders import as_frame, data_files
from tests.comparison import assert_rows
from tests.interruptions import inject_task_failures, stopped_at_commit

SCHEMA = "key string, value int"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda **options: KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["key"], **options
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: as_frame(spark, SCHEMA, pairs)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_folder_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(10))
    entries_before = set(checkpoint_dir.iterdir())
    with temporary_folder(spark, "test") as folder:
        materialize(existing_df, folder)
    assert set(checkpoint_dir.iterdir()) == entries_before and existing_df.count() == 10


def test_write_once_skips_writes_after_successful_commit(spark, tmp_path):
    attempts = []
    with stopped_at_commit(1):
        write_once(spark, str(tmp_path), attempts.append)
    for _ in range(3):
        write_once(spark, str(tmp_path), attempts.append)
    assert len(attempts) == 2


def test_batch_log_stores_committed_batches_exactly_once(spark, tmp_path, rows):
    def open_log() -> BatchLog:
        return BatchLog(spark, str(tmp_path), SCHEMA)

    open_log().append(1, inject_task_failures(rows(("a", 1), ("a", 1))))
    with stopped_at_commit(1):
        open_log().append(2, rows(("lost", 1)))
    for version in (1, 2, 2):
        open_log().append(version, rows((None, 2)))
    assert_rows(open_log().read(), [("a", 1, 1), ("a", 1, 1), (None, 2, 2)])


def test_compaction_reduces_folder_count_and_preserves_rows_and_versions(
    spark, tmp_path, rows
):
    def append_and_compact(version: int) -> BatchLog:
        log = BatchLog(spark, str(tmp_path), SCHEMA)
        log.append(version, rows(("a", version)))
        log.fold(max_folders=2)
        return log

    for version in range(10):
        if version == 8:
            with stopped_at_commit(3):
                append_and_compact(version)
        log = append_and_compact(version)
    assert_rows(log.read(), [("a", version, version) for version in range(10)])
    assert [commit.level for commit in log.live] == [2, 0]


def test_upsert_replaces_all_rows_for_matching_keys(open_table, rows):
    table = open_table()
    assert_rows(table.read(), [])
    table.overwrite(
        0,
        rows(
            ("kept", 1), ("kept", 1), ("twice", 1), ("twice", 2), ("gone", 1), (None, 1)
        ),
    )
    table.upsert(
        1,
        rows(("twice", 3), ("gone", -1), (None, 2), ("new", 1)),
        delete_where="value < 0",
    )
    assert_rows(
        open_table().read(),
        [("kept", 1), ("kept", 1), ("twice", 3), (None, 2), ("new", 1)],
    )
    assert_rows(
        open_table().rows_for(rows(("twice", 0), ("gone", 0)).select("key")),
        [("twice", 3)],
    )


def test_duplicate_and_stale_versions_are_ignored(open_table, rows):
    open_table().upsert(7, rows(("a", 1)))
    open_table().upsert(7, rows(("a", 2)))
    open_table().overwrite(6, rows(("a", 3)))
    assert_rows(open_table().read(), [("a", 1)])


def test_uncommitted_batch_is_not_visible_to_readers(open_table, rows):
    open_table().upsert(1, rows(("a", 1)))
    with stopped_at_commit(1):
        open_table().upsert(2, rows(("a", 2), ("b", 2)))
    assert_rows(open_table().read(), [("a", 1)])
    open_table().upsert(2, rows(("c", 3)))
    assert_rows(open_table().read(), [("a", 1), ("c", 3)])


def test_old_batches_are_compacted_into_snapshot(open_table, rows):
    table = open_table(max_folders=2)
    for version, pair in enumerate([("a", 1), ("b", 1), ("a", -1), ("c", 1)]):
        table.upsert(version, rows(pair), delete_where="value < 0")
    current_df = open_table().read()
    assert_rows(current_df, [("b", 1), ("c", 1)])
    superseded = {Path(path).name for path in open_table().superseded_paths()}
    assert len(superseded) == 3 and not superseded & {
        Path(file).parent.name for file in current_df.inputFiles()
    }


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, open_table, rows):
    table = open_table(max_folders=2)
    table.overwrite(0, spark.range(5000).selectExpr("string(id) AS key", "0 AS value"))
    base_files = data_files(tmp_path)
    for version in range(1, 6):
        table.upsert(
            version, rows(("7", version), (str(version), -1)), delete_where="value < 0"
        )
    current_df = open_table().read()
    assert current_df.count() == 4995 and current_df.filter("value != 0").collect() == [
        ("7", 5)
    ]
    folders = {Path(file).parent.name for file in current_df.inputFiles()}
    assert len(folders) <= 3 and folders >= {file.parent.name for file in base_files}


def test_compaction_skips_large_batches(spark, tmp_path, rows):
    with settings.overridden(spark, {settings.LARGE_FOLDER_BYTES: "10000"}):
        log = BatchLog(spark, str(tmp_path), SCHEMA)
        large_df = spark.range(5000).selectExpr("string(id) AS key", "0 AS value")
        for version, batch_df in enumerate(
            [rows(("a", 1)), large_df, rows(("b", 1)), rows(("c", 1))]
        ):
            log.append(version, batch_df)
            log.fold(max_folders=2)
    reopened = BatchLog(spark, str(tmp_path), SCHEMA)
    assert (
        reopened.live == log.live == [(1, 0, True), (3, 1, False)]
        and reopened.read().count() == 5003
    )


def test_retention_deletes_only_superseded_folders_written_by_current_run(
    spark, tmp_path, rows
):
    BatchLog(spark, str(tmp_path), SCHEMA).append(0, rows(("earlier run", 0)))
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    with settings.overridden(spark, {settings.RETENTION_SECONDS: "0"}):
        for version in (1, 2):
            log.append(version, rows(("this run", version)))
            log.fold(max_folders=2)
    retained_names = [f"{0:020d}-00", f"{2:020d}-01"]
    for folder in (tmp_path, tmp_path / "_commits"):
        assert sorted(entry.name for entry in folder.glob("0*")) == retained_names
    assert BatchLog(spark, str(tmp_path), SCHEMA).read().count() == 3
