"""Fast, deterministic hashing of integer arrays."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# The increment and multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def window_hashes(
    values: np.ndarray, lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding-window hashes of concatenated texts and the window count per text.

    Windows that cross a text boundary are excluded.
    """
    counts = np.maximum(lengths - window_size + 1, 0)
    num_windows = max(len(values) - window_size + 1, 0)
    values = values.astype(np.uint64, copy=False)
    hashes = values[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= _GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    valid_mask = np.tile([True, False], len(counts)).repeat(
        np.c_[counts, lengths - counts].ravel()
    )
    return mix64(hashes[valid_mask[:num_windows]]), counts


def split_into_hash_sets(hashes: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split the output of `window_hashes` into one array of distinct hashes per text."""
    offsets = np.append(0, np.cumsum(counts))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    indices = np.flatnonzero(is_new[:-1])
    distinct = hashes[indices]
    return [
        distinct[start:end]
        for start, end in pairwise(indices.searchsorted(offsets).tolist())
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values, several times faster than `np.unique` on one text's hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
