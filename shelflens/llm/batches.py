"""Utilities for processing Arrow batches in slices of bounded size.

A batch of long texts can be very large. The operators need many times a text's size in working memory, so they
process a few megabytes at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of a few slices, unless the session already sets a limit.

    A task holds several off-heap copies of its batch, so jobs that process long texts should call this first.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "7m")


def bounded_slices(
    weights: np.ndarray, max_weight: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most ``max_weight`` each. A row over the limit gets its own slice."""
    cumulative, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        num_rows = (
            int(
                np.searchsorted(
                    cumulative, cumulative[start] + max_weight, side="right"
                )
            )
            - 1
            - start
        )
        stop = start + max(1, min(num_rows, max_rows or num_rows))
        yield slice(start, stop)
        start = stop


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices of texts totalling at most ``max_bytes`` each."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, max_rows
    )


def map_texts(
    func: Callable[..., pa.Array],
    schema: str,
    text: Column | str,
    *extra_cols: Column,
    max_rows: int | None = None
) -> Column:
    """Apply ``func`` as an Arrow UDF to bounded slices of ``text`` and the matching rows of ``extra_cols``."""

    def map_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in text_slices(columns[0], max_rows=max_rows):
                yield func(*(column[rows] for column in columns))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(map_slices, schema)(text, *extra_cols)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty. On bytes, ``split`` and ``lower`` are ASCII-only."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each list (0 for null) and the flattened values."""
    return (
        pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64),
        lists.flatten().to_numpy(),
    )


def to_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    """Build a binary array from offsets and a data buffer without copying the data."""
    offset_array = pa.array(offsets, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(offset_array) - 1, [None, offset_array.buffers()[1], data]
    )
