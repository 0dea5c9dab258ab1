"""Nearest-neighbour search over a bounded centroid table, one Arrow batch of vectors at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topictide.kernels.arrow import to_list_array, to_matrix
from topictide.kernels.geometry import nearest_means, squared_norms, pop_nearest
from topictide.kernels.runs import run_starts

# Groups with at most this many centroids are too small to justify a separate matrix product.
_SMALL_GROUP_CENTROIDS = 24


@dataclass(frozen=True)
class SearchOptions:
    """Options for a nearest-neighbour search.

    Attributes:
        count: The number of neighbours to return, nearest first.
        tie: The tolerance within which distances count as equal. Ties go to the lowest `cf_id`.
        apart: A column of both the query rows and the centroids. Pairs with equal values in it
            are excluded.
    """

    count: int = 1
    tie: float = 0.0
    apart: str | None = None


def build_index_arrays(model: pa.Table) -> tuple:
    """Sort centroids (_group, _side, centroid, cf_id, ...) and build the `CentroidIndex` arrays.

    The results are plain Arrow and NumPy values, so they can be broadcast to any executor.
    """
    model = model.sort_by([("_group", "ascending"), ("cf_id", "ascending")])
    groups, sizes = pc.value_counts(model["_group"]).flatten()
    return (
        to_matrix(model["centroid"]),
        model.drop_columns(["_group", "_side", "centroid"]),
        model["_side"].combine_chunks().dictionary_encode(),
        groups,
        np.concatenate([[0], np.cumsum(sizes.to_numpy())]),
    )


@dataclass(frozen=True)
class CentroidIndex:
    """Centroids sorted by group, oldest first. `groups[i]` spans `bounds[i]:bounds[i + 1]`."""

    means: np.ndarray
    reported: pa.Table
    sides: pa.DictionaryArray
    groups: pa.Array
    bounds: np.ndarray
    wanted: SearchOptions

    def search(
        self, groups: pa.Array, exclusion_keys: pa.Array, vectors: pa.Array
    ) -> pa.ListArray:
        """Return each vector's nearest centroids in its list of `groups`, with their `distance`."""
        rows = pc.list_parent_indices(groups).to_numpy()
        group_indices = (
            pc.index_in(pc.list_flatten(groups), self.groups).fill_null(-1).to_numpy()
        )
        has_vector = np.asarray(vectors.is_valid())
        is_searchable = has_vector[rows] & (group_indices >= 0)
        query_codes = (
            pc.index_in(exclusion_keys.filter(has_vector), self.sides.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        probes = (np.cumsum(has_vector) - 1)[rows[is_searchable]], group_indices[
            is_searchable
        ]
        rows, indices, sq_dists = self._probe(
            to_matrix(vectors.drop_null()), query_codes, *probes
        )

        # Results from a single probe are already sorted, with ties resolved.
        is_multi_probe = len(group_indices) > len(vectors)
        order = np.lexsort((sq_dists, rows) if is_multi_probe else (rows,))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < self.wanted.count]

        matches = self.reported.take(indices[top_k])
        fields = [
            *(column.combine_chunks() for column in matches.columns),
            sq_dists[top_k] ** 0.5,
        ]
        structs = pa.StructArray.from_arrays(
            fields, [*matches.column_names, "distance"]
        )
        parent_indices = np.flatnonzero(has_vector)[rows[top_k]]
        return to_list_array(
            structs, np.bincount(parent_indices, minlength=len(vectors))
        )

    def _probe(
        self,
        queries: np.ndarray,
        query_codes: np.ndarray,
        rows: np.ndarray,
        groups: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search each row's group; return each match's row, centroid index and squared distance."""
        starts = self.bounds[groups]
        sizes = np.diff(self.bounds)[groups]
        # Batch small groups of equal size together, and search each larger group separately.
        batch_keys = np.where(sizes <= _SMALL_GROUP_CENTROIDS, -sizes, groups)
        order = np.argsort(batch_keys)
        indices = np.empty((len(rows), self.wanted.count), np.int64)
        sq_dists = np.empty(indices.shape)
        for batch in np.split(order, run_starts(batch_keys[order]))[1:]:
            vectors = queries[rows[batch]]
            indices[batch] = self._nearest(
                vectors, query_codes[rows[batch]], starts[batch], sizes[batch[0]]
            )
            # Direct subtraction is exact near zero, where the matrix product loses half its digits.
            sq_dists[batch] = squared_norms(
                self.means[indices[batch]] - vectors[:, None]
            )
        probes, ranks = np.nonzero(indices >= 0)
        return rows[probes], indices[probes, ranks], sq_dists[probes, ranks]

    def _nearest(
        self,
        vectors: np.ndarray,
        query_codes: np.ndarray,
        starts: np.ndarray,
        group_size: int,
    ) -> np.ndarray:
        count = self.wanted.count
        tie = self.wanted.tie
        centroid_codes = self.sides.indices.to_numpy()
        if group_size <= _SMALL_GROUP_CENTROIDS:
            candidates = starts[:, None] + np.arange(group_size)
            sq_dists = squared_norms(self.means[candidates] - vectors[:, None])
            if self.wanted.apart:
                sq_dists[query_codes[:, None] == centroid_codes[candidates]] = np.inf
            columns = pop_nearest(sq_dists, count, tie)
        else:
            group = slice(starts[0], starts[0] + group_size)
            exclusion_codes = (
                (query_codes, centroid_codes[group]) if self.wanted.apart else None
            )
            columns = nearest_means(
                vectors, self.means[group], count, tie, exclusion_codes
            )
        return np.where(columns < 0, -1, columns + starts[:, None])
