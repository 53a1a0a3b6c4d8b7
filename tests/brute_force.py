"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections.abc import Iterable, Mapping

import numpy as np


def merge_overlapping(groups: Iterable[Iterable]) -> list[set]:
    """Merge groups that share members into connected components."""
    components: list[set] = []
    for group in map(set, groups):
        overlapping = [component for component in components if component & group]
        components = [
            component for component in components if not component & group
        ] + [group.union(*overlapping)]
    return components


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def most_similar(
    features: Mapping[int, Mapping[object, float]], top_k: int
) -> list[tuple]:
    """Return (item, neighbour, cosine similarity, rank) for each item's top neighbours, breaking ties by lowest ID."""
    items = sorted(features)
    feature_indices = {
        name: index for index, name in enumerate(set().union(*features.values()))
    }
    vectors = np.zeros((len(items), len(feature_indices)))
    for vector, item in zip(vectors, items):
        vector[[feature_indices[name] for name in features[item]]] = list(
            features[item].values()
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = (vectors @ vectors.T * (1 - np.eye(len(items)))).round(12)
    return [
        (item, items[neighbour_index], float(row[neighbour_index]), rank)
        for item, row in zip(items, similarities)
        for rank, neighbour_index in enumerate(
            np.argsort(-row, kind="stable")[:top_k], 1
        )
        if row[neighbour_index] > 0
    ]
