"""Substring deduplication: remove passages that also occur in an earlier document.

Words are split on ASCII whitespace and compared verbatim. Each sliding window of ``window`` words is hashed, and
duplicates are found in two steps: within each task, so that a passage shared by a third of the corpus does not
become a hot key, and then within buckets of bounded size. Duplicate windows are merged into maximal spans.

Two windows match if they share a 64-bit hash and a bucket, which is chosen by a second hash. The bucket count grows
with the corpus, so the false positive probability stays below one in 10**12 per window at any scale.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.functions.names import all_columns, unused_name
from shelflens.llm.batches import (
    as_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_slices,
)
from shelflens.llm.documents import DOCUMENT_KEY, KeyedDocuments, total_text_bytes
from shelflens.llm.record_shuffle import BLOCK_SCHEMA, RecordShuffle
from shelflens.llm.window_hashes import (
    BUCKET_BASE,
    HASH_BASE,
    WINDOW_DTYPE,
    hash_words,
    rolling_hashes,
    mark_duplicate_windows,
)
from shelflens.storage.folders import materialize

WINDOW_WORDS = 50
BUCKET_TEXT_BYTES = 8 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_WHITE_SPACE = np.frombuffer(b" \t\n\v\f\r", dtype=np.uint8)
_RUNS_SCHEMA = "rank long, variant long, firsts array<int>, lasts array<int>"
_REMOVAL_SCHEMA = "struct<n_words: long, n_removed: long, spans: array<struct<start: int, stop: int>>, text: binary>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> 24) % buckets


def _bucket_of_document(windows: np.ndarray, buckets: int) -> np.ndarray:
    return _bucket_of(
        (windows["rank"] ^ windows["variant"]).view(np.uint64) * np.uint64(BUCKET_BASE),
        buckets,
    )


def _build_windows(texts: pa.RecordBatch, window: int, buckets: int) -> np.ndarray:
    """Build window records for a batch of texts, resolving duplicates within the batch."""
    word_hashes = [hash_words(text.split()) for text in as_bytes(texts["text"])]
    word_counts = np.array(list(map(len, word_hashes)))
    word_hashes = np.concatenate(word_hashes)
    window_counts = np.maximum(word_counts - window + 1, 0)
    window_offsets = concat_ranges(lengths_to_offsets(word_counts)[:-1], window_counts)
    windows = np.zeros(len(window_offsets), dtype=WINDOW_DTYPE)
    windows["hash"] = rolling_hashes(word_hashes, window, HASH_BASE)[window_offsets]
    windows["bucket"] = _bucket_of(
        rolling_hashes(word_hashes, window, BUCKET_BASE)[window_offsets], buckets
    )
    windows["start"] = concat_ranges(np.zeros_like(window_counts), window_counts)
    for name in DOCUMENT_KEY:
        windows[name] = np.repeat(texts[name].to_numpy(), window_counts)

    # Known duplicates need no further comparison, so partition them by document. This avoids skew: however
    # frequent a window is, its hash bucket receives it only once per batch.
    is_candidate, is_duplicate = mark_duplicate_windows(windows)
    windows["repeated"], windows["hash"][is_duplicate] = is_duplicate, 0
    windows["bucket"][is_duplicate] = _bucket_of_document(
        windows.compress(is_duplicate), buckets
    )
    return windows.compress(is_candidate | is_duplicate)


def _find_duplicates_in_bucket(
    chunks: Iterable[np.ndarray], buckets: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's duplicate windows, rebucketed by document. Only distinct windows are retained between chunks."""
    candidates = np.empty(0, dtype=WINDOW_DTYPE)
    for chunk in chunks:
        windows = np.concatenate((candidates, chunk))
        candidates, duplicates = (
            windows.compress(mask) for mask in mark_duplicate_windows(windows)
        )
        duplicates["hash"], duplicates["bucket"] = 0, _bucket_of_document(
            duplicates, buckets
        )
        yield duplicates


def _runs_by_document(windows: np.ndarray) -> pa.RecordBatch:
    """Merge each document's duplicate windows into runs of consecutive start positions."""
    windows = windows.take(
        np.lexsort((windows["start"], windows["variant"], windows["rank"]))
    )
    starts = windows["start"]
    firsts = run_starts(
        windows["rank"], windows["variant"], starts - np.arange(len(starts))
    )
    lasts = np.append(firsts[1:], len(starts)) - 1
    keys = [windows[name][firsts] for name in DOCUMENT_KEY]
    doc_offsets = run_starts(*keys)
    runs = (
        to_list_array(np.append(doc_offsets, len(firsts)), starts[indices])
        for indices in (firsts, lasts)
    )
    return pa.record_batch(
        [*(key[doc_offsets] for key in keys), *runs], [*DOCUMENT_KEY, "firsts", "lasts"]
    )


def _find_duplicate_runs(
    texts: DataFrame, window: int, bucket_text_bytes: int
) -> DataFrame:
    """For each text with duplicate windows, return each run's first and last start position (``firsts``, ``lasts``).

    Windows are shuffled twice: all of them by content hash, then only the duplicates by document.
    """
    spark = texts.sparkSession
    partitions = settings.shuffle_partitions(spark)
    buckets = partitions * max(
        1, math.ceil(total_text_bytes(texts) / bucket_text_bytes / partitions)
    )
    shuffle = RecordShuffle(WINDOW_DTYPE, buckets, partitions)

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield shuffle.pack(_build_windows(batch[row_slice], window, buckets))

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            shuffle.pack, _find_duplicates_in_bucket(shuffle.unpack(batches), buckets)
        )

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_runs_by_document, shuffle.unpack(batches, portion=math.inf))

    # A window's bucket depends on the other texts in its batch, so sort to keep task retries deterministic.
    blocks = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        emit_windows, BLOCK_SCHEMA
    )
    duplicates = shuffle.by_bucket(blocks).applyInArrow(find_duplicates, BLOCK_SCHEMA)
    runs = shuffle.by_bucket(duplicates).applyInArrow(merge_runs, _RUNS_SCHEMA)
    with settings.overridden(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize(runs.hint("rebalance"))


def _removal_spans(
    words: list[bytes], duplicate_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal spans covered by duplicate windows, including their other occurrences in the same text."""
    hashes = rolling_hashes(hash_words(words), window, HASH_BASE)
    starts = np.flatnonzero(np.isin(hashes, hashes[duplicate_starts]))
    gaps = np.diff(starts) > window
    return starts[np.append(True, gaps)], starts[np.append(gaps, True)] + window


def _remove_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> bytes:
    """Remove each word span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    is_whitespace = np.isin(np.frombuffer(b" " + text, dtype=np.uint8), _WHITE_SPACE)
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    result = b"".join(
        text[begin:end]
        for begin, end in zip(
            [0, *word_starts[stops]], [*word_starts[starts], len(text)]
        )
    )
    return result.rstrip() if word_starts[stops[-1]] == len(text) else result


def _deduplicate_texts(
    texts: pa.Array, firsts: pa.Array, lasts: pa.Array, window: int
) -> pa.Array:
    """Return the removal result for each text. The new text is null if unchanged, to avoid sending it back."""
    removals = []
    for text, run_firsts, run_lasts in zip(
        as_bytes(texts), firsts.to_pylist(), lasts.to_pylist()
    ):
        words = text.split()
        if run_firsts is None:
            removals.append((len(words), 0, [], None))
            continue
        starts, stops = _removal_spans(
            words,
            concat_ranges(np.array(run_firsts), np.subtract(run_lasts, run_firsts) + 1),
            window,
        )
        removals.append(
            (
                len(words),
                (stops - starts).sum(),
                list(zip(starts, stops)),
                _remove_spans(text, starts, stops),
            )
        )
    result_type = pa.struct(
        {
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "spans": _SPANS_TYPE,
            "text": pa.binary(),
        }
    )
    return pa.array(removals, result_type)


def _apply_removals(
    docs: DataFrame, window: int, bucket_text_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the documents with deduplicated ``text``, and the added struct column describing the removals."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = KeyedDocuments(docs)
    removal_col = unused_name("_cut", docs)
    df, runs = keyed_docs.beside(
        _find_duplicate_runs(keyed_docs.texts(), window, bucket_text_bytes)
    )
    df = df.withColumn(
        removal_col,
        map_texts(
            partial(_deduplicate_texts, window=window),
            _REMOVAL_SCHEMA,
            "text",
            runs.firsts,
            runs.lasts,
        ),
    )
    return df.withColumn(
        "text", F.coalesce(F.col(removal_col)["text"].cast("string"), "text")
    ).drop(runs), F.col(removal_col)


def remove_duplicate_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Remove from each ``text`` the words covered by any window that also occurs in a document with a lower id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word ranges ``[start, stop)``).
    Duplicates are detected on the original input, and the remaining text is preserved verbatim.

    Null and empty texts, texts shorter than a window, and repeats within a single document are left unchanged. Rows
    that share an id, identical or not, are not deduplicated against each other. Null ids sort last.
    """
    df, removal = _apply_removals(docs, window, bucket_text_bytes)
    columns = {
        "n_words": removal["n_words"],
        "n_removed": removal["n_removed"],
        "removed_spans": removal["spans"],
    }
    return df.withColumns(columns).drop(removal)


def deduplicate_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Like :func:`remove_duplicate_passages`, but keep only the input columns and drop fully duplicated documents."""
    df, removal = _apply_removals(docs, window, bucket_text_bytes)
    is_fully_removed = (removal["n_removed"] > 0) & (
        removal["n_removed"] == removal["n_words"]
    )
    # Filter with explode: a regular filter would be pushed down and evaluate the removal UDF a second time.
    explode_filter = F.explode(F.when(~is_fully_removed, F.array(F.lit(0)))).alias(
        unused_name("_kept", df)
    )
    return df.select("*", explode_filter).select(*all_columns(docs))
