"""Union-find over arrays of edges."""

from __future__ import annotations

import numpy as np


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along edges; `roots` maps each node to the lowest node in its component."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        needs_union = left != right
        if not needs_union.any():
            return roots
        left = left[needs_union]
        right = right[needs_union]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
