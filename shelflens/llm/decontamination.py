"""Detect and remove benchmark text in training documents using only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters; only ASCII letters are lowercased.
A window is an n-gram of ``window`` words from a benchmark item, or the whole item if it is shorter. Window
hashes are broadcast and the documents are scanned against them, which avoids shuffling the corpus. Only
the hash matches are then verified by exact comparison.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.names import all_columns
from shelflens.llm.documents import DOCUMENT_KEY, KeyedDocuments
from shelflens.operators.skew import skew_join
from shelflens.storage.folders import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_WINDOWS = 4_000_000

# Java matches named character classes several times faster than the equivalent explicit ranges.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_SEPARATORS = r"[\p{ASCII}&&\P{Alnum}]*"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _normalised_words() -> Column:
    return F.regexp_extract_all(
        F.translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), F.lit(_WORD), 0
    )


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, "size")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window as a ``phrase`` with its ``size``, hashes and the items that contain it."""
    items = benchmark.select("item_id", _normalised_words().alias("words")).filter(
        "size(words) > 0"
    )
    with_size = items.withColumn("size", F.least(F.size("words"), F.lit(window)))
    positions = with_size.withColumn(
        "start", F.explode(F.expr("sequence(0, size(words) - size)"))
    )
    return positions.groupBy(
        F.array_join(_window_words(), " ").alias("phrase"),
        "size",
        F.xxhash64(_window_words()).alias("window_hash"),
        F.xxhash64(F.get("words", "start")).alias("opening_hash"),
    ).agg(F.collect_set("item_id").alias("item_ids"))


def _find_candidate_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Find positions whose n-gram hash matches one of ``windows``, which must be small enough to broadcast.

    Each position is checked only for the sizes of windows that start with its word, so short items of many
    different sizes do not multiply the work.
    """
    tokenized = texts.select(*DOCUMENT_KEY, _normalised_words().alias("words"))
    # Use an outer explode; otherwise Spark tokenizes every text a second time just to filter out empty arrays.
    positions = tokenized.select(
        "*", F.posexplode_outer("words").alias("start", "word")
    )
    prefixes = windows.select("opening_hash", "size").distinct()
    hashes = windows.select("window_hash")
    return (
        positions.join(
            F.broadcast(prefixes), F.xxhash64("word") == F.col("opening_hash")
        )
        .join(
            F.broadcast(hashes),
            F.xxhash64(_window_words()) == F.col("window_hash"),
            "left_semi",
        )
        .select(
            *DOCUMENT_KEY, "start", F.array_join(_window_words(), " ").alias("phrase")
        )
    )


def _find_verified_matches(
    texts: DataFrame, benchmark: DataFrame, window: int, max_broadcast: int
) -> DataFrame:
    """Return every exact window match as a word range ``[start, stop)`` with its benchmark item ids."""
    if min(window, max_broadcast) < 1:
        raise ValueError("window and max_broadcast must be positive")
    windows = materialize(_benchmark_windows(benchmark, window))
    num_shards = max(1, math.ceil(windows.count() / max_broadcast))
    shards = (
        windows.filter(F.pmod("window_hash", F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    candidates = reduce(
        DataFrame.union,
        (materialize(_find_candidate_matches(texts, shard)) for shard in shards),
    )
    matches = skew_join(
        candidates, windows.select("phrase", "size", "item_ids"), ["phrase"]
    )
    return matches.selectExpr(
        *DOCUMENT_KEY, "start", "start + size AS stop", "item_ids"
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into ``spans`` and collect their ``item_ids``."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = matches.withColumn("after_gap", F.col("start") > prev_max_stop)
    with_span_id = with_gap_flag.withColumn(
        "span", F.count_if("after_gap").over(window_spec)
    )
    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    spans = with_span_id.groupBy(*DOCUMENT_KEY, "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), item_ids
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"), item_ids
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from the text, along with their trailing separators."""

    def join_gaps(tokens: Column) -> Column:
        def slice_gap(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["stop"], F.lit(0))
            stop = F.coalesce(F.get(spans, index)["start"], F.size(tokens))
            return F.slice(tokens, start + 1, stop - start)

        return F.array_join(
            F.flatten(F.transform(F.sequence(F.lit(0), F.size(spans)), slice_gap)), ""
        )

    # Wrap the tokens in a single-element array so that they are evaluated once rather than once per gap.
    tokens = F.array(F.regexp_extract_all(text, F.lit(_WORD + _SEPARATORS), 0))
    return F.concat(
        F.regexp_extract(text, f"^{_SEPARATORS}", 0), F.transform(tokens, join_gaps)[0]
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``hit_spans`` (zero-based word ranges ``[start, stop)``), ``n_hit``, the
    sorted ``item_ids`` and ``contaminated``. A benchmark with more than ``max_broadcast`` windows is split into
    shards of about that size, and the corpus is scanned once per shard.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. Each row is checked
    on its own full text, even if it is a duplicate or its id is null or not unique. A window shared by several
    items counts for all of them; an item with a null id still matches but is omitted from ``item_ids``.
    """
    with_counts = docs.withColumn(
        "n_words",
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"),
    )
    keyed = KeyedDocuments(with_counts)
    joined, matches = keyed.beside(
        materialize(
            _aggregate_matches(
                _find_verified_matches(keyed.texts(), benchmark, window, max_broadcast)
            )
        )
    )
    spans = F.coalesce(matches["spans"], F.array())
    contamination_cols = {
        "hit_spans": spans,
        "n_hit": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span["stop"] - span["start"],
        ),
        "item_ids": F.coalesce(matches["item_ids"], F.array()),
        "contaminated": matches.isNotNull(),
    }
    return joined.withColumns(contamination_cols).drop(matches)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Drop the documents that :func:`mark_contamination` would flag, preserving the input columns."""
    keyed = KeyedDocuments(docs)
    matches = _find_verified_matches(keyed.texts(), benchmark, window, max_broadcast)
    return keyed.without(materialize(matches.select(*DOCUMENT_KEY).distinct()))


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Remove the spans that :func:`mark_contamination` would flag, preserving all rows and the remaining text."""
    keyed = KeyedDocuments(docs)
    joined, matches = keyed.beside(
        materialize(
            _aggregate_matches(
                _find_verified_matches(keyed.texts(), benchmark, window, max_broadcast)
            )
        )
    )
    clean_text = F.when(matches.isNull(), F.col("text")).otherwise(
        _remove_spans(F.col("text"), matches["spans"])
    )
    return joined.withColumn("text", clean_text).select(*all_columns(docs))
