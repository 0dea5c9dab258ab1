"""Find similar summaries within a feed and across feeds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
    transform,
)

from topictide.functions.scalars import round_for_report
from topictide.functions.vectors import summary_mean
from topictide.kernels.arrow import to_matrix
from topictide.kernels.geometry import ROUNDING_TOLERANCE, normalize_rows, row_chunks
from topictide.kernels.linking import union_edges
from topictide.operators.approximate import find_approximate_neighbours
from topictide.operators.components import with_component
from topictide.operators.groups import (
    SaltedBlocks,
    Columns,
    apply_to_groups,
    null_safe_join,
)
from topictide.operators.nearest import SearchOptions
from topictide.session import materialize


def related_clusters(summaries: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each summary's `top_n` approximate nearest neighbours from other feeds."""
    points = summaries.select("cf_id", "feed", summary_mean().alias("vector"))
    matches = find_approximate_neighbours(
        points, summaries, ["cf_id"], SearchOptions(top_n, apart="feed")
    )
    neighbours = transform(
        "neighbours",
        lambda neighbour: struct(
            round_for_report(neighbour["distance"]).alias("distance"),
            neighbour["cf_id"].alias("other_cf_id"),
            neighbour["feed"].alias("other_feed"),
        ),
    )
    return matches.select(
        "*", posexplode(sort_array(neighbours)).alias("at", "other")
    ).select(
        "cf_id",
        (F.col("at") + 1).alias("place"),
        "feed",
        "other.other_cf_id",
        "other.other_feed",
        "other.distance",
    )


def group_related_summaries(summaries: DataFrame, min_cosine: float = 0.5) -> DataFrame:
    """Group each feed's summaries into connected components by exact cosine similarity.

    Two summaries share an edge if the similarity of their linear sums is at least `min_cosine`.
    """
    nodes = summaries.select("feed", "cf_id", "n")
    edges = _spanning_edges(summaries, min_cosine)
    members = materialize(with_component(nodes, edges, ["feed"], "cf_id", "group_id"))
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("n_summaries"), F.sum("n").alias("n_vectors")
    )
    return null_safe_join(members, group_sizes, ["group_id"]).select(
        "cf_id", "feed", "group_id", "n_summaries", "n_vectors"
    )


def _spanning_edges(summaries: DataFrame, min_cosine: float) -> DataFrame:
    """Return a reduced edge set with the same connected components as the full similarity graph.

    Each feed is hash-partitioned into blocks of bounded size, and each block pair is compared in
    one task. Instead of every similar pair, the task emits one edge per summary, pointing to the
    first summary in its local component.
    """
    blocks = SaltedBlocks(summaries, ["feed"])
    salted = blocks.deal(summaries.select("feed", "cf_id", "linear_sum"), "cf_id")
    replicated = blocks.copy(salted, "partner").withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def build_edges(table: pa.Table) -> Columns:
        points = normalize_rows(to_matrix(table["linear_sum"]))
        block_ids = table["block"].to_numpy()
        low, high = (
            np.flatnonzero(block_ids == table[col][0].as_py())
            for col in ("low", "high")
        )
        roots = np.arange(len(table))
        candidates = points[high].T
        for chunk in row_chunks(len(low), len(high)):
            left, right = np.nonzero(
                points[low[chunk]] @ candidates >= min_cosine - ROUNDING_TOLERANCE
            )
            roots = union_edges(roots, low[chunk][left], high[right])
        return {"node": table["cf_id"], "other": table["cf_id"].take(roots)}

    return apply_to_groups(
        replicated, ["feed", "low", "high"], build_edges, "node bigint, other bigint"
    )
