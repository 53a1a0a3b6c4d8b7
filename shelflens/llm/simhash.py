"""Near-duplicate detection using SimHash fingerprints.

See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). Text is split on ASCII whitespace, and only
A-Z are lowercased. A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
shingles. Groups are the connected components formed by linking fingerprints within a small Hamming distance.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import as_bytes, map_texts
from shelflens.llm.documents import DOCUMENT_KEY, NULL_ID_RANK, KeyedDocuments
from shelflens.llm.hamming_links import SHARD_SIZE, build_hamming_edges
from shelflens.operators.components import connected_components
from shelflens.operators.skew import skew_join
from shelflens.storage.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), dtype=np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(_fingerprint(text, shingle_words) for text in as_bytes(texts)),
            np.int64,
        )
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the full text's signed 64-bit SimHash. Text shorter than a shingle counts as one; blank text gives 0."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(partial(_fingerprints, shingle_words=shingle_words), "long", text)


def _grouped(
    texts: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each document key with its ``fingerprint`` and the minimum key in its group as ``leader``.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons.
    """
    fingerprints = materialize(
        texts.select(
            *DOCUMENT_KEY, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    unique_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    # A task retry may connect a group with different edges, so materialize the edges before shuffling them.
    components = connected_components(
        materialize(build_hamming_edges(unique_fingerprints, max_distance, shard_size))
    )
    joined = skew_join(
        fingerprints,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        "left",
    )
    members = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    leaders = members.groupBy("component").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("leader")
    )
    return skew_join(members, leaders, ["component"]).select(
        *DOCUMENT_KEY, "fingerprint", "leader"
    )


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the minimum id in the document's group (including its own).

    Null and blank texts have fingerprint 0 and are grouped like any other. Each row is grouped by its own full
    text, even if the row is a duplicate or its id is null or shared. Groups with only null ids get a null ``component_id``.
    """
    keyed_docs = KeyedDocuments(docs)
    joined, group = keyed_docs.beside(
        _grouped(keyed_docs.texts(), shingle_words, max_distance, shard_size)
    )
    columns = {
        "fingerprint": group["fingerprint"],
        "component_id": F.nullif(group["leader"]["rank"], F.lit(NULL_ID_RANK)),
    }
    return joined.withColumns(columns).drop(group)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per :func:`mark_near_duplicates` group, preserving the input columns.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    keyed_docs = KeyedDocuments(docs)
    groups = _grouped(keyed_docs.texts(), shingle_words, max_distance, shard_size)
    duplicate_keys = groups.filter(F.struct(*DOCUMENT_KEY) != F.col("leader")).select(
        *DOCUMENT_KEY
    )
    return keyed_docs.without(materialize(duplicate_keys), keep_repeats=False)
