"""Distances between a batch of vectors and a matrix of means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Differences in squared distance below this are treated as rounding error.
ROUNDING_TOLERANCE = 1e-14

# Number of distance matrix cells that fit in the CPU cache.
CELLS_PER_CHUNK = 1 << 18

_MIN_CHUNK_ROWS = 128


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    norms = np.sqrt(squared_norms(vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def squared_distances(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix product."""
    sq_dists = (-2 * vectors) @ means.T
    sq_dists += squared_norms(means)
    sq_dists += squared_norms(vectors)[:, None]
    return sq_dists


def tie_upper_bound(sq_dist: np.ndarray | float, tie: float) -> np.ndarray | float:
    """Return the largest squared distance that still ties with `sq_dist`."""
    return (abs(sq_dist) ** 0.5 + tie) ** 2 * (
        1 + ROUNDING_TOLERANCE
    ) + ROUNDING_TOLERANCE


def argmin_with_ties(sq_dists: np.ndarray, tie: float) -> np.ndarray:
    """Return the first index along the last axis whose squared distance ties with the minimum."""
    return (
        sq_dists <= tie_upper_bound(sq_dists.min(axis=-1, keepdims=True), tie)
    ).argmax(axis=-1)


def pop_nearest(sq_dists: np.ndarray, count: int, tie: float) -> np.ndarray:
    """Return the column indices of each row's `count` smallest distances, padded with -1.

    The selected distances are set to infinity in place.
    """
    rows = np.arange(len(sq_dists))
    columns = np.full((len(sq_dists), count), -1)
    for rank in range(min(count, sq_dists.shape[1])):
        nearest = argmin_with_ties(sq_dists, tie)
        columns[:, rank] = np.where(np.isfinite(sq_dists[rows, nearest]), nearest, -1)
        sq_dists[rows, nearest] = np.inf
    return columns


def row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split the rows of a distance matrix into slices of about `CELLS_PER_CHUNK` cells."""
    chunk_size = max(CELLS_PER_CHUNK // max(n_columns, 1), _MIN_CHUNK_ROWS)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def nearest_means(
    vectors: np.ndarray,
    means: np.ndarray,
    count: int = 1,
    tie: float = 0.0,
    exclusion_codes: tuple[np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Return the indices of each vector's `count` nearest means, padded with -1.

    `exclusion_codes` holds a code for each vector and each mean; pairs with equal codes are
    skipped. A single-precision pass resolves unambiguous rows at a third of the cost. Rows whose
    ranking could be affected by rounding error are recomputed in double precision.
    """

    def mask_excluded(sq_dists: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        if exclusion_codes is not None:
            sq_dists[exclusion_codes[0][rows, None] == exclusion_codes[1]] = np.inf
        return sq_dists

    indices = np.empty((len(vectors), count + 1), np.int64)
    scores = np.empty(indices.shape)
    sq_norms = squared_norms(means)
    with np.errstate(over="ignore", invalid="ignore"):
        left = np.column_stack([-2 * vectors, np.ones(len(vectors))]).astype(np.float32)
        right = np.column_stack([means, sq_norms]).astype(np.float32)
        for chunk in row_chunks(len(vectors), len(means)):
            approx_scores = mask_excluded(left[chunk] @ right.T, chunk)
            for rank in range(count + 1):
                nearest = np.arange(len(approx_scores)), approx_scores.argmin(axis=1)
                indices[chunk, rank], scores[chunk, rank] = (
                    nearest[1],
                    approx_scores[nearest],
                )
                approx_scores[nearest] = np.inf
        margins = np.diff(scores)

    max_sq_dist = 2 * (squared_norms(vectors)[:, None] + sq_norms.max())
    error_bound = (vectors.shape[1] + 4) * np.finfo(np.float32).eps * max_sq_dist
    is_resolved = np.isfinite(margins) & (
        margins > tie_upper_bound(max_sq_dist, tie) - max_sq_dist + error_bound
    )
    ambiguous_rows = np.flatnonzero(~is_resolved.all(axis=1))
    for chunk in row_chunks(len(ambiguous_rows), len(means)):
        rows = ambiguous_rows[chunk]
        sq_dists = mask_excluded(squared_distances(vectors[rows], means), rows)
        indices[rows, :count] = pop_nearest(sq_dists, count, tie)
    return indices[:, :count]
