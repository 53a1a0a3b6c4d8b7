"""Fault injection helpers that fail a job or task at a chosen point to simulate node loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelflens.storage import batch_log, folders

_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Fail the given commit (1-based) between writing its data and its marker, and assert that the block raises."""
    commit_counter = count(1)
    original_touch = folders.touch

    def touch_or_fail(spark, path: str) -> None:
        if next(commit_counter) >= number:
            raise RuntimeError(_FAILURE_MESSAGE)
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        for module in (folders, batch_log):
            monkeypatch.setattr(module, "touch", touch_or_fail)
        yield


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, then fail the first attempt of each even-numbered partition to force a retry."""

    def yield_then_fail(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2 == 0:
            raise RuntimeError(_FAILURE_MESSAGE)

    return df.mapInArrow(yield_then_fail, df.schema)
