"""Exact maximum inner product search within one shard, using branch and bound on a ball tree.

See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012). A node's upper bound is the score of
its centre plus its radius times the query norm. Each query visits the child with the higher bound first and
prunes nodes whose bound is below its current kth score. Queries at the same node are processed as a batch.
"""

from typing import NamedTuple

import numpy as np

from shelflens.llm.batches import run_starts

NO_SCORE, MAX_SCORE = -(2**63), 2**63 - 1

# Doubles represent all integers below this exactly. The tolerance far exceeds any rounding error in a bound.
_MAX_EXACT_DOUBLE = 2**52
_TOLERANCE = 1e-9


def outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    """Return whether each match ranks ahead of the other, by score descending and then id ascending."""
    return (scores > other_scores) | (scores == other_scores) & (ids < other_ids)


class TopKMatches:
    """Running top ``k`` matches per query. Every slot starts at the query's floor, the match a candidate must beat."""

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        self.scores, self.ids = (
            np.repeat(floor[:, None], k, axis=1) for floor in (floor_scores, floor_ids)
        )

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Insert the candidates that outrank their query's current kth match."""
        is_better = outranks(
            scores, ids, self.scores[query_idx, -1], self.ids[query_idx, -1]
        )
        updated_idx = np.unique(query_idx[is_better])
        k = self.scores.shape[1]
        query_idx = np.concatenate((np.repeat(updated_idx, k), query_idx[is_better]))
        scores = np.concatenate((self.scores[updated_idx].ravel(), scores[is_better]))
        ids = np.concatenate((self.ids[updated_idx].ravel(), ids[is_better]))
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[run_starts(query_idx[order])[:, None] + np.arange(k)]
        self.scores[updated_idx], self.ids[updated_idx] = scores[top_idx], ids[top_idx]


class _BallNode(NamedTuple):
    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple


class BallTree:
    """Index of integer vectors and their ids, bisected along the direction of greatest spread down to ``leaf_size``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self._root = self._grow(np.arange(len(ids)), leaf_size)

    def search(
        self,
        queries: np.ndarray,
        top_k: TopKMatches,
        exclude_ids: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` for each query, skipping its id in ``exclude_ids``. Return the number of pairs scored."""
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)

        def compute_bounds(node: _BallNode, query_idx: np.ndarray) -> np.ndarray:
            return np.maximum(
                points[query_idx] @ node.centre + node.radius * norms[query_idx],
                NO_SCORE,
            )

        def compute_inner_products(
            members: np.ndarray, query_idx: np.ndarray
        ) -> np.ndarray:
            """Score in float64, then recompute with Python integers the rare pairs that could lose precision."""
            scores = (points[query_idx] @ self._points[members].T).clip(
                -_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE
            )
            scores = scores.astype(np.int64)
            rows, columns = np.nonzero(
                np.outer(norms[query_idx], self._lengths[members]) >= _MAX_EXACT_DOUBLE
            )
            terms = (
                queries[query_idx[rows]].astype(object)
                * self._vectors[members[columns]]
            )
            scores[rows, columns] = terms.sum(axis=1).clip(-MAX_SCORE, MAX_SCORE)
            return scores

        def score_leaf(members: np.ndarray, query_idx: np.ndarray) -> None:
            scores = compute_inner_products(members, query_idx)
            is_candidate = scores >= top_k.scores[query_idx, -1:]
            if exclude_ids is not None:
                is_candidate &= exclude_ids[query_idx, None] != self._ids[members]
            rows, columns = np.nonzero(is_candidate)
            top_k.offer(
                query_idx[rows], scores[rows, columns], self._ids[members[columns]]
            )

        def visit(node: _BallNode, query_idx: np.ndarray, bounds: np.ndarray) -> int:
            query_idx = query_idx[bounds >= top_k.scores[query_idx, -1]]
            if not len(query_idx):
                return 0
            if not node.children:
                score_leaf(node.members, query_idx)
                return len(query_idx) * len(node.members)
            left, right = node.children
            left_bounds = compute_bounds(left, query_idx)
            right_bounds = compute_bounds(right, query_idx)
            left_first = left_bounds >= right_bounds
            return (
                visit(left, query_idx[left_first], left_bounds[left_first])
                + visit(right, query_idx, right_bounds)
                + visit(left, query_idx[~left_first], left_bounds[~left_first])
            )

        all_query_idx = np.arange(len(queries))
        return visit(
            self._root, all_query_idx, compute_bounds(self._root, all_query_idx)
        )

    def _grow(self, members: np.ndarray, leaf_size: int) -> _BallNode:
        points = self._points[members]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(members) <= leaf_size:
            return _BallNode(centre, radius, members, ())
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        halves = np.array_split(
            members[np.argsort(points @ (right_pivot - left_pivot))], 2
        )
        return _BallNode(
            centre,
            radius,
            members,
            tuple(self._grow(half, leaf_size) for half in halves),
        )
