"""Incremental clustering of a bounded block of rows.

Implements the BIRCH leaf insertion rule (Zhang, Ramakrishnan and Livny, SIGMOD 1996), with an
exact search for the nearest summary.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topictide.kernels.arrow import to_lists, to_matrix
from topictide.kernels.geometry import (
    ROUNDING_TOLERANCE,
    squared_distances,
    squared_norms,
    tie_upper_bound,
)
from topictide.settings import FitRule

_CHUNK_ROWS = 96


class Summaries(NamedTuple):
    """Cluster summaries (BIRCH clustering features) stored as parallel arrays."""

    cf_id: np.ndarray
    n: np.ndarray
    linear_sum: np.ndarray
    squared_sum: np.ndarray

    @classmethod
    def of_vectors(cls, ids: np.ndarray, vectors: np.ndarray) -> Summaries:
        """Create a singleton summary for each unit vector."""
        return cls(ids, np.ones(len(ids), np.int64), vectors, np.ones(len(ids)))

    @classmethod
    def from_table(cls, table: pa.Table) -> Summaries:
        """Read the four summary columns from an Arrow table."""
        return cls(
            table["cf_id"].to_numpy(),
            table["n"].to_numpy(),
            to_matrix(table["linear_sum"]),
            table["squared_sum"].to_numpy(),
        )

    def columns(self) -> dict[str, np.ndarray | pa.Array]:
        """Return the four summary columns for building an Arrow table."""
        return {**self._asdict(), "linear_sum": to_lists(self.linear_sum)}

    def take(self, indices: np.ndarray | list[int]) -> Summaries:
        """Return the summaries at the given indices."""
        return Summaries(*(column[indices] for column in self))

    def means(self) -> np.ndarray:
        """Return the mean vector of each summary."""
        return self.linear_sum / self.n[:, None]


def merge_into_summaries(
    rows: Summaries, n_fitted: int, rule: FitRule, horizons: np.ndarray | None = None
) -> tuple[Summaries, int]:
    """Merge each row, in order, into its nearest summary if the radius allows, or start a new one.

    Args:
        rows: The existing model's summaries, oldest first, followed by the rows to merge.
        n_fitted: The number of leading rows that belong to the existing model.
        rule: The radius threshold and the tie tolerance.
        horizons: For each row, a distance within which the given model is known to be complete.
            Processing stops at a row whose nearest summary might be missing from the input.

    Returns:
        The rows, each replaced by a snapshot of its summary just after the row was merged, and
        the number of rows processed. The remaining rows are unchanged.
    """
    snapshots = Summaries(*(column.copy() for column in rows))
    points = rows.means()
    means = points.copy()
    counts = rows.n.tolist()
    variances = (rows.squared_sum / rows.n - squared_norms(points)).tolist()
    latest_row = list(range(n_fitted))

    def try_merge(summary_row: int, row: int, sq_dist: float) -> float | None:
        """Merge a summary into the row if the radius allows; return the row's weight, or None."""
        weight = counts[row] / (counts[summary_row] + counts[row])
        variance = (1 - weight) * (
            variances[summary_row] + weight * sq_dist
        ) + weight * variances[row]
        if variance > rule.threshold**2 + ROUNDING_TOLERANCE:
            return None
        variances[row] = variance
        snapshots.n[row] = counts[row] = counts[summary_row] + counts[row]
        snapshots.cf_id[row] = snapshots.cf_id[summary_row]
        snapshots.linear_sum[row] += snapshots.linear_sum[summary_row]
        snapshots.squared_sum[row] += snapshots.squared_sum[summary_row]
        return weight

    for start in range(n_fitted, len(points), _CHUNK_ROWS):
        chunk = points[start : start + _CHUNK_ROWS]
        n_summaries = len(latest_row)
        sq_dists = squared_distances(chunk, means[: n_summaries + len(chunk)])
        sq_dists[:, n_summaries:] = np.inf
        updated_slots = {}
        for row, row_sq_dists in enumerate(squared_distances(chunk, chunk), start):
            candidates = sq_dists[row - start]
            tie_bound = tie_upper_bound(candidates.item(candidates.argmin()), rule.tie)
            if (
                horizons is not None
                and row > n_fitted
                and tie_bound >= horizons.item(row) ** 2
            ):
                return snapshots, row
            slot = int((candidates <= tie_bound).argmax())
            sq_dist = candidates.item(slot)
            if latest_row and (weight := try_merge(latest_row[slot], row, sq_dist)):
                # Lance-Williams update: derive distances to the merged mean from those to its parts.
                sq_dists[:, slot] = (1 - weight) * (
                    sq_dists[:, slot] - weight * sq_dist
                ) + weight * row_sq_dists
                latest_row[slot] = row
            else:
                slot = len(latest_row)
                sq_dists[:, slot] = row_sq_dists
                latest_row.append(row)
            updated_slots[slot] = row
        means[list(updated_slots)] = snapshots.take(
            list(updated_slots.values())
        ).means()
    return snapshots, len(points)
