"""Connected components per key, for graphs with no edges between different keys."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from topictide.kernels.linking import union_edges
from topictide.operators.groups import (
    Columns,
    apply_to_groups,
    null_safe_join,
    route_by_size,
)
from topictide.session import materialize


def with_component(
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    node_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the minimum `node_col` value in each row's connected component.

    `edges` has the key columns plus `node` and `other`, and is treated as undirected.
    """
    oriented_edges = edges.select(
        *keys,
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    )
    roots = route_by_size(
        materialize(oriented_edges.filter(col("node") != col("other")).distinct()),
        keys,
        small=lambda df: _union_find_by_key(df, keys),
        large=lambda df: _contract_to_stars(df, keys),
    ).withColumnsRenamed({"node": node_col, "other": output_col})
    return null_safe_join(nodes, roots, [*keys, node_col], "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _union_find_by_key(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    def find_roots(table: pa.Table) -> Columns:
        nodes = (
            pa.chunked_array(table["node"].chunks + table["other"].chunks)
            .unique()
            .sort()
        )
        endpoints = [
            pc.index_in(table[name], nodes).to_numpy() for name in ("node", "other")
        ]
        return {
            "node": nodes,
            "other": nodes.take(union_edges(np.arange(len(nodes)), *endpoints)),
        }

    return apply_to_groups(edges, keys, find_roots, edges.drop(*keys).schema)


def _contract_to_stars(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Alternate large-star and small-star passes until each node points to its component's minimum.

    The number of passes is polylogarithmic in the component size, and the edge count never
    increases (Kiveris et al., Connected Components in MapReduce and Beyond, SoCC 2014).
    """
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges, keys)), keys))
        if _is_star_forest(edges, keys):
            return edges


def _find_min_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*keys, "node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges, keys).withColumnRenamed(
        "node", "other"
    )
    joined = null_safe_join(edges, min_neighbours, [*keys, "other"], "left")
    return joined.select(
        *keys, "node", coalesce("lowest", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = null_safe_join(edges, _find_min_neighbours(edges, keys), [*keys, "node"])
    source = when(col("other") == col("lowest"), col("node")).otherwise(col("other"))
    return joined.select(
        *keys, source.alias("node"), col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return True if every node either is a root or points to exactly one root."""
    roots = edges.select(*keys, col("other").alias("node")).distinct()
    endpoints = edges.select(*keys, "node").unionByName(roots)
    return endpoints.groupBy(*keys, "node").count().filter(col("count") > 1).isEmpty()
