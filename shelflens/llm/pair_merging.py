"""Byte-pair encoding (BPE) merge loop, backed by a segment tree over the byte positions of a piece.

Each leaf stores the rank of the pair starting at its position, and each internal node stores the minimum of its
leaves, so the root gives the next merge. A merge updates three leaves: the merge position, its left neighbour and
the removed token. A piece of n bytes therefore takes O(n log n) steps. Pieces of similar length are batched, with
one tree each, so that NumPy calls are vectorised across them. Batches too small to benefit, such as a single very
long word, run the same algorithm in plain Python.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping

import numpy as np

from shelflens.llm.batches import lengths_to_offsets, concat_ranges

_NO_RANK = 2**31 - 1
_NO_TOKEN = -1
_MIN_VECTORISED_ROWS = 8


class PairRanks:
    """Lookup table from a token pair to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._keys, self._ranks = np.array(
            [*pairs, (2**63 - 1, _NO_RANK)], dtype=np.int64
        ).T.copy()

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``_NO_RANK`` (above all valid ranks) if it cannot be merged."""
        keys = left << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)

    def one_at_a_time(self) -> Callable[[int, int], int]:
        """Return a scalar version of :meth:`of` that looks up a single pair."""
        keys, ranks = self._keys.data, self._ranks.data

        def get_rank(left: int, right: int) -> int:
            key = left << 32 | right
            index = bisect_left(keys, key)
            return ranks[index] if keys[index] == key else _NO_RANK

        return get_rank


def _tree_nodes(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Build one segment tree per row of ranks and concatenate them. Each has its root at index 1 and its leaves last.

    A node stores its minimum rank with that rank's position in the low bits, so ties resolve to the leftmost.
    """
    n_rows, width = ranks.shape
    nodes = np.zeros((n_rows, 2 * width), dtype=np.int64)
    nodes[:, width:] = ranks << depth | np.arange(width)
    for level in reversed(range(depth)):
        children = nodes[:, 2 << level : 4 << level]
        nodes[:, 1 << level : 2 << level] = np.minimum(
            children[:, 0::2], children[:, 1::2]
        )
    return nodes.ravel()


class SegmentTree:
    """A min segment tree over ``ranks``, whose length must be a power of two."""

    def __init__(self, ranks: np.ndarray):
        self._width = len(ranks)
        self._depth = self._width.bit_length() - 1
        self._nodes = _tree_nodes(ranks[None], self._depth).data

    def least(self) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position."""
        return divmod(self._nodes[1], self._width)

    def update(self, position: int, rank: int) -> None:
        """Set a leaf and update its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        node = position + self._width
        value = rank << self._depth | position
        while node and nodes[node] != value:
            nodes[node] = value
            value = min(value, nodes[node ^ 1])
            node >>= 1


class SegmentTrees:
    """A batch of min segment trees, one per row of ``ranks``, whose width must be a power of two."""

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        self._depth = self._width.bit_length() - 1
        self._levels = np.arange(self._depth + 1)[:, None]
        self._nodes = _tree_nodes(ranks, self._depth)

    def least(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each selected tree."""
        roots = self._nodes[tree_indices * (2 * self._width) + 1]
        return roots >> self._depth, roots & (self._width - 1)

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf in each selected tree and update its ancestors."""
        tree_offsets = tree_indices * (2 * self._width)
        paths = (positions + self._width) >> self._levels
        values = np.empty_like(paths)
        values[0] = ranks << self._depth | positions
        values[1:] = self._nodes[tree_offsets + (paths[:-1] ^ 1)]
        self._nodes[tree_offsets + paths] = np.minimum.accumulate(values)


def _merge_row(row: np.ndarray, pair_ranks: PairRanks) -> None:
    """Merge one piece's tokens in place. ``_NO_TOKEN`` pads both ends of the row and replaces removed tokens."""
    tree = SegmentTree(pair_ranks.of(row, np.roll(row, -1)))
    tokens = row.data
    get_rank = pair_ranks.one_at_a_time()
    prev_pos, next_pos = ((np.arange(len(row)) + step).data for step in (-1, 1))
    while True:
        rank, pos = tree.least()
        if rank == _NO_RANK:
            return
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[removed]
        tokens[pos], tokens[removed] = rank, _NO_TOKEN
        next_pos[pos], prev_pos[right] = right, pos
        tree.update(removed, _NO_RANK)
        tree.update(pos, get_rank(rank, tokens[right]))
        tree.update(left, get_rank(tokens[left], rank))


def _merge_rows_vectorised(tokens: np.ndarray, pair_ranks: PairRanks) -> None:
    """Merge all rows in place. Vectorised equivalent of :func:`_merge_row`."""
    n_rows, width = tokens.shape
    trees = SegmentTrees(pair_ranks.of(tokens, np.roll(tokens, -1, axis=1)))
    prev_pos, next_pos = (
        np.tile(np.arange(width) + step, (n_rows, 1)) for step in (-1, 1)
    )
    rows = np.arange(n_rows)
    while True:
        rank, pos = trees.least(rows)
        can_merge = rank != _NO_RANK
        rows = rows[can_merge]
        rank = rank[can_merge]
        pos = pos[can_merge]
        if not len(rows):
            return
        left = prev_pos[rows, pos]
        removed = next_pos[rows, pos]
        right = next_pos[rows, removed]
        tokens[rows, pos], tokens[rows, removed] = rank, _NO_TOKEN
        next_pos[rows, pos], prev_pos[rows, right] = right, pos
        trees.update(rows, removed, _NO_RANK)
        trees.update(rows, pos, pair_ranks.of(rank, tokens[rows, right]))
        trees.update(rows, left, pair_ranks.of(tokens[rows, left], rank))


def merge_pieces(
    lengths: np.ndarray, byte_tokens: np.ndarray, pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to concatenated pieces given as one token per byte. Returns their offsets and merged tokens."""
    offsets = lengths_to_offsets(lengths)
    merged = np.empty(len(byte_tokens), dtype=np.int32)
    widths = 1 << np.ceil(np.log2(lengths + 2)).astype(np.int64)
    for width in np.unique(widths):
        piece_indices = np.flatnonzero(widths == width)
        byte_indices = concat_ranges(offsets[piece_indices], lengths[piece_indices])
        token_mask = (0 < np.arange(width)) & (
            np.arange(width) <= lengths[piece_indices, None]
        )
        tokens = np.full(token_mask.shape, _NO_TOKEN, dtype=np.int64)
        tokens[token_mask] = byte_tokens[byte_indices]
        if len(piece_indices) >= _MIN_VECTORISED_ROWS:
            _merge_rows_vectorised(tokens, pair_ranks)
        else:
            for row in tokens:
                _merge_row(row, pair_ranks)
        merged[byte_indices] = tokens[token_mask]
    is_token = merged != _NO_TOKEN
    return lengths_to_offsets(is_token)[offsets], merged[is_token]
