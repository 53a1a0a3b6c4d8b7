"""A forest of BK-trees over 64-bit fingerprints, stored in flat arrays.

See Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973). A node's children are keyed by
their Hamming distance to it. By the triangle inequality, any descendant within ``radius`` of a query is in a
subtree whose edge key is within ``radius`` of the query's distance to the node.
"""

from typing import NamedTuple, Self

import numpy as np

from shelflens.llm.batches import lengths_to_offsets, concat_ranges

_MAX_DISTANCE = 64


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (_MAX_DISTANCE + 1) + distances


class BkForest(NamedTuple):
    """BK-trees of the given ``sizes``, each stored contiguously with its root first.

    ``parents`` holds indices relative to the tree's root and ``edges`` the distance to the parent (-1 for roots).
    """

    sizes: np.ndarray
    fingerprints: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, sizes: np.ndarray, fingerprints: np.ndarray) -> Self:
        """Build the forest one level at a time, inserting each tree's fingerprints in input order."""
        roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        parents = np.full(len(roots), -1, dtype=np.int32)
        edges = np.full(len(roots), -1, dtype=np.int8)
        pending = np.flatnonzero(np.arange(len(roots)) != roots)
        nodes = roots[pending]
        while len(pending):
            distances = _hamming_distance(fingerprints[pending], fingerprints[nodes])
            _, first_idx, edge_idx = np.unique(
                _edge_key(nodes, distances), return_index=True, return_inverse=True
            )
            children = pending[first_idx]
            parents[children], edges[children] = (
                nodes[first_idx] - roots[children],
                distances[first_idx],
            )
            still_pending = pending != children[edge_idx]
            pending = pending[still_pending]
            nodes = children[edge_idx][still_pending]
        return cls(sizes, fingerprints, parents, edges)

    def search(
        self, tree_idx: np.ndarray, queries: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each query's tree. Return parallel arrays of queries and the fingerprints within ``radius``."""
        roots = lengths_to_offsets(self.sizes)[:-1]
        children = np.flatnonzero(self.parents >= 0)
        keys = _edge_key(
            (np.repeat(roots, self.sizes) + self.parents)[children],
            self.edges[children],
        )
        order = np.argsort(keys)
        keys, children = keys[order], children[order]
        nodes = roots[tree_idx]
        matches = [(queries[:0], queries[:0])]
        while len(nodes):
            distances = _hamming_distance(queries, self.fingerprints[nodes])
            is_match = distances <= radius
            matches.append((queries[is_match], self.fingerprints[nodes[is_match]]))
            start = keys.searchsorted(
                _edge_key(nodes, np.maximum(distances - radius, 0))
            )
            stop = keys.searchsorted(
                _edge_key(nodes, np.minimum(distances + radius, _MAX_DISTANCE)),
                side="right",
            )
            nodes = children[concat_ranges(start, stop - start)]
            queries = np.repeat(queries, stop - start)
        matched_queries, matched_fingerprints = map(np.concatenate, zip(*matches))
        return matched_queries, matched_fingerprints
