"""Coarse quantization of the vector space, used to co-locate similar vectors in the same task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from topictide.kernels.arrow import to_lists, to_matrix
from topictide.kernels.geometry import normalize_rows, nearest_means
from topictide.kernels.kmeans import lloyd_step

MAX_CELLS = 2048

_SAMPLE_PER_CELL = 24
_TRAINING_PASSES = 4
# Stops rounding error from deciding the side of a vector on a hyperplane, such as a cell centre.
_PLANE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cells:
    """Up to `MAX_CELLS` normalized cell centres, with the estimated fraction of data in each cell."""

    centres: np.ndarray
    shares: np.ndarray

    def nearest(self, vector: Column, n_cells: int = 1) -> Column:
        """Return the IDs of the `n_cells` nearest cells by cosine similarity, nearest first."""
        centres = self.centres

        @arrow_udf("array<bigint>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            return to_lists(
                nearest_means(to_matrix(vectors), centres, min(n_cells, len(centres)))
            )

        # Mark as non-deterministic so the optimizer does not copy the UDF into downstream filters.
        return find_nearest_cells.asNondeterministic()(vector)

    def region(self, vector: Column, n_regions: int, seed: int = 0) -> Column:
        """Assign a vector to one of about `n_regions` regions, which may far outnumber the cells.

        Cells with enough data for several regions are repeatedly bisected by random hyperplanes
        through their centre, so similar vectors tend to share a region at any data size.
        """
        centres = self.centres
        n_splits = np.log2(np.maximum(self.shares * n_regions, 1)).astype(np.int64)
        planes = np.random.default_rng(seed).normal(
            size=(centres.shape[1], n_splits.max(initial=0))
        )

        @arrow_udf("bigint")
        def assign_regions(vectors: pa.Array) -> pa.Array:
            points = normalize_rows(to_matrix(vectors))
            cell_ids = nearest_means(points, centres)[:, 0]
            residuals = points - centres[cell_ids] * (points * centres[cell_ids]).sum(
                axis=1, keepdims=True
            )
            sign_bits = (residuals @ planes > _PLANE_TOLERANCE) @ (
                1 << np.arange(planes.shape[1])
            )
            return pa.array(
                cell_ids + len(centres) * (sign_bits % (1 << n_splits[cell_ids]))
            )

        return assign_regions.asNondeterministic()(vector)


def deterministic_uniform(key: Column, seed: int = 0) -> Column:
    """Hash `key` to a uniform value in [0, 1] that is stable across partitioning and retries."""
    return xxhash64(lit(seed), key) / 2.0**64 + 0.5


def train_cells(
    summaries: DataFrame, n_summaries: int, n_cells: int, seed: int = 0
) -> Cells:
    """Fit about `n_cells` cells with spherical k-means on a bounded sample of the `n_summaries` rows.

    Sampling only affects how rows are partitioned; every row is still processed.
    """
    n_cells = min(n_cells, MAX_CELLS)
    hashed = summaries.select(
        deterministic_uniform(col("cf_id"), seed).alias("ticket"), "linear_sum"
    )
    sample = hashed.filter(
        col("ticket") * n_summaries <= n_cells * _SAMPLE_PER_CELL
    ).toArrow()
    points = normalize_rows(to_matrix(sample.sort_by("ticket")["linear_sum"]))
    if not len(points):
        return Cells(points, np.zeros(0))
    # Initializing from random rows puts more cells where the data is dense.
    centres = points[:n_cells]
    for _ in range(_TRAINING_PASSES):
        centres = normalize_rows(lloyd_step(points, np.ones(len(points)), centres))
    nonempty_cells, cell_sizes = np.unique(
        nearest_means(points, centres), return_counts=True
    )
    return Cells(centres[nonempty_cells], cell_sizes / len(points))
