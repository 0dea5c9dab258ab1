"""Grouping helpers for parallel arrays."""

from __future__ import annotations

import numpy as np


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def last_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the last index of each distinct composite key, in order of first appearance."""
    keys = zip(*(column.tolist() for column in columns))
    last_index_by_key = {key: index for index, key in enumerate(keys)}
    return np.fromiter(last_index_by_key.values(), np.int64, len(last_index_by_key))
