"""Approximate nearest neighbours using an inverted file (IVF), for models too large to scan."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, explode, percentile, size, struct

from topictide.operators.cells import Cells, deterministic_uniform, train_cells
from topictide.operators.groups import null_safe_join
from topictide.operators.nearest import (
    NEAREST,
    NeighbourSearch,
    SearchOptions,
    compute_centroids,
)
from topictide.session import materialize

_CALIBRATION_ROWS = 1000


def find_approximate_neighbours(
    queries: DataFrame,
    model: DataFrame,
    id_cols: Sequence[str],
    options: SearchOptions = NEAREST,
    recall: float = 0.98,
) -> DataFrame:
    """Replace each row's `vector` with its `neighbours`, probing only the nearest cells.

    The model is partitioned into about sqrt(size) cells. The probe count is calibrated on a sample
    of the queries to reach the target `recall`. Distances are exact, but a closer summary may exist
    in a cell that was not probed. Queries with too few neighbours fall back to exact search.
    """
    centroids = compute_centroids(model, *([options.apart] if options.apart else []))

    def run_exact_search(df: DataFrame) -> DataFrame:
        return (
            NeighbourSearch(centroids, wanted=options).find(df, id_cols).drop("vector")
        )

    model_size = model.count()
    if model_size == 0:
        return run_exact_search(queries)

    cells = train_cells(model, model_size, math.isqrt(model_size))
    ivf_index = materialize(
        centroids.withColumn("cell", cells.nearest(col("centroid"))[0])
    )
    sample = queries.filter(
        deterministic_uniform(struct(*id_cols), seed=1) * queries.count()
        <= _CALIBRATION_ROWS
    )
    ground_truth = NeighbourSearch(ivf_index, wanted=options).find(
        materialize(sample), id_cols
    )
    probe_cells = cells.nearest(
        col("vector"), _estimate_probe_count(ground_truth, cells, recall)
    )
    probe_results = NeighbourSearch(ivf_index, ["cell"], options).find_among(
        queries, id_cols, probe_cells
    )
    results = materialize(probe_results.drop("vector"))

    is_complete = size("neighbours") == options.count
    incomplete_ids = results.filter(~is_complete).select(*id_cols)
    if incomplete_ids.isEmpty():
        return results
    fallback_results = run_exact_search(
        null_safe_join(queries, incomplete_ids, id_cols, "left_semi")
    )
    return results.filter(is_complete).unionByName(fallback_results)


def _estimate_probe_count(ground_truth: DataFrame, cells: Cells, recall: float) -> int:
    """Estimate how many cells each query must probe to reach the target `recall`."""
    ranked = ground_truth.withColumn(
        "choices", cells.nearest(col("vector"), len(cells.centres))
    )
    neighbour_cells = ranked.select("choices", explode("neighbours.cell").alias("cell"))
    cell_rank = array_position("choices", col("cell"))
    return math.ceil(neighbour_cells.agg(percentile(cell_rank, recall)).first()[0] or 1)
