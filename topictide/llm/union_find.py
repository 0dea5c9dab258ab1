"""Distributed union-find for the connected components of a graph too large for a single task.

Each partition reduces its edges to a star forest, which preserves connectivity and never increases
the edge count. Between passes, pointer jumping redirects each edge to its target's minimum
neighbour, halving long chains (Kiveris et al., Connected Components in MapReduce and Beyond, 2014).
Edges are partitioned by their larger endpoint, so a large component is never sent to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from topictide.kernels.linking import union_edges
from topictide.llm.shuffles import stage_and_release_shuffles, get_shuffle_partitions
from topictide.operators.groups import null_safe_join

_MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce materialized edges (node, other) to one from each node to its component's minimum."""
    n_edges = edges.count()
    n_partitions = math.ceil(n_edges / _MAX_EDGES_PER_TASK)
    repartition_args = (
        (n_partitions, "node")
        if n_partitions > get_shuffle_partitions(edges.sparkSession)
        else ("node",)
    )
    while n_edges:
        forest = stage_and_release_shuffles(
            edges.repartition(*repartition_args).mapInArrow(
                _build_star_forest, edges.schema
            ),
            n_edges,
        )
        if _is_star_forest(forest):
            return forest
        edges = _jump_pointers(forest)
    return edges


def with_group(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add `group`, the minimum node in `node_col`'s component, defaulting to the node itself."""
    lookup = components.toDF(node_col, "group")
    return null_safe_join(df, lookup, [node_col], "left").withColumn(
        "group", coalesce("group", node_col)
    )


def _build_star_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["other"].chunks)
            .unique()
            .sort()
        )
        endpoints = [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
        roots = union_edges(np.arange(len(nodes)), *endpoints)
        stars = pa.record_batch({"node": nodes, "other": nodes.take(roots)})
        yield stars.filter(roots != np.arange(len(nodes)))


def _jump_pointers(forest: DataFrame) -> DataFrame:
    min_neighbours = forest.groupBy(col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    joined = null_safe_join(forest, min_neighbours, ["other"], "left")
    return joined.select("node", coalesce("lowest", "other").alias("other"))


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = forest.select(posexplode(array("other", "node")).alias("own", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("own").alias("own"), count("*").alias("links")
    )
    return node_stats.filter((col("own") == 1) & (col("links") > 1)).count() == 0
