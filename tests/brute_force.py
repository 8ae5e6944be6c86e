"""Brute-force reference implementations of the distributed algorithms."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import numpy as np


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def within_one_edit(left: str, right: str) -> bool:
    prefix_len = 0
    while (
        prefix_len < min(len(left), len(right))
        and left[prefix_len] == right[prefix_len]
    ):
        prefix_len += 1
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def normalize_text(text: str) -> str:
    return " ".join(text.lower().split())


def min_within_cluster_sse(values: np.ndarray) -> float:
    """Return the minimum within-cluster sum of squares over all splits into three ranges."""
    sorted_values = np.sort(values - np.median(values))
    sums, squares = (np.append(0, np.cumsum(sorted_values**power)) for power in (1, 2))

    def cost(start, end):
        total = sums[end] - sums[start]
        return squares[end] - squares[start] - total**2 / np.maximum(end - start, 1)

    size = len(sorted_values)
    return min(
        (cost(0, np.arange(cut + 1)) + cost(np.arange(cut + 1), cut)).min()
        + cost(cut, size)
        for cut in range(size + 1)
    )
