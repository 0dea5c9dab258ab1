"""K-means on a bounded sample."""

from __future__ import annotations

import numpy as np

from topictide.kernels.geometry import (
    ROUNDING_TOLERANCE,
    nearest_means,
    squared_distances,
)

_TRIALS = 6


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Select up to `n_clusters` distinct points as initial centroids.

    Uses greedy k-means++ (Arthur and Vassilvitskii, SODA 2007).
    """
    rng = np.random.default_rng(0)
    seed_indices = [int(weights.argmax())]
    min_sq_dists = squared_distances(points[seed_indices], points)[0]
    while len(seed_indices) < n_clusters:
        cost = np.where(
            min_sq_dists > 10 * ROUNDING_TOLERANCE, min_sq_dists * weights, 0
        )
        if not cost.any():
            break
        candidates = rng.choice(len(points), _TRIALS, p=cost / cost.sum())
        candidate_sq_dists = np.minimum(
            squared_distances(points[candidates], points), min_sq_dists
        )
        best = (candidate_sq_dists @ weights).argmin()
        seed_indices.append(int(candidates[best]))
        min_sq_dists = candidate_sq_dists[best]
    return points[seed_indices]


def lloyd_step(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run one Lloyd iteration, dropping centroids with no assigned points."""
    labels = nearest_means(points, centroids)[:, 0]
    sums = np.column_stack(
        [np.bincount(labels, feature * weights) for feature in points.T]
    )
    cluster_weights = np.bincount(labels, weights)
    return sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, passes: int
) -> np.ndarray:
    """Fit up to `n_clusters` weighted k-means centroids, each with at least one assigned point."""
    centroids = init_kmeans_plus_plus(points, weights, n_clusters)
    updated = lloyd_step(points, weights, centroids)
    for _ in range(passes):
        lookahead = lloyd_step(points, weights, updated)
        if len(lookahead) < len(centroids) or np.array_equal(updated, centroids):
            break
        centroids, updated = updated, lookahead
    return centroids
