"""Rabin-Karp rolling hashes and duplicate detection for word windows."""

from collections.abc import Sequence

import numpy as np
import xxhash

from shelflens.llm.batches import run_starts

# ``start`` is the window's word offset in its document; ``repeated`` means it is known to occur in an earlier document.
WINDOW_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("bucket", "<u4"),
        ("rank", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("repeated", "?"),
    ]
)

# Two independent odd bases: one for the window's hash, the other for the bucket in which it is compared.
HASH_BASE = 0x9E3779B97F4A7C15
BUCKET_BASE = 0xD6E8FEB86659FD93


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words)
    )


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of every window of ``width`` consecutive values.

    Sliding the window adds one term and removes another, so each hash is a difference of two prefix sums.
    It is then divided by the power of the base at the window's start; the base must be odd to be invertible.
    """
    num_windows = max(0, len(values) - width + 1)
    prefix_sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), base, dtype=np.uint64)),
        out=prefix_sums[1:],
    )
    return (prefix_sums[width:] - prefix_sums[:num_windows]) * np.cumprod(
        np.full(num_windows, pow(base, -1, 2**64), dtype=np.uint64)
    )


def mark_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group windows by hash and return two boolean masks: representatives and duplicates.

    A window is a duplicate if it is already flagged ``repeated`` or also occurs in a document with a lower rank.
    The remaining windows need only one representative per hash and document.
    """
    is_duplicate = windows["repeated"].copy()
    is_representative = ~is_duplicate
    indices = np.flatnonzero(~is_duplicate)
    indices = indices[np.argsort(windows["hash"][indices])]
    counts = np.diff(run_starts(windows["hash"][indices]), append=len(indices))
    indices = indices[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    ranks = windows["rank"][indices]
    is_later = ranks > np.repeat(
        np.minimum.reduceat(ranks, np.cumsum(counts) - counts), counts
    )
    is_duplicate[indices[is_later]], is_representative[indices], earliest = (
        True,
        False,
        indices[~is_later],
    )
    is_representative[
        earliest[run_starts(windows["hash"][earliest], windows["variant"][earliest])]
    ] = True
    return is_representative, is_duplicate
