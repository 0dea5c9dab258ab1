"""Near-duplicate detection for embeddings, partitioned into cells by spherical k-means.

Each vector is assigned to its nearest (home) cell, and the vectors in a cell are compared with
blocked matrix multiplication (Abbas et al., SemDeDup, 2023). A vector is also replicated, as a
visitor, to every cell whose boundary with its home cell is within half the maximum match distance.
Any matching pair that spans a boundary has one vector that close to it, so no match is missed.
Exact duplicates are collapsed before comparison. Large cells are split into blocks, and each block
pair is compared in a task that returns only match counts and a spanning forest. A pair of vectors
is counted only in the first cell that compares it.

A cluster of near-duplicates gets a single centroid regardless of its size. Vectors within half the
threshold angle of a centroid all match each other, so the matches within a large *clique* of this
kind are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from topictide.kernels.arrow import to_list_array, to_matrix
from topictide.kernels.linking import union_edges
from topictide.llm.columns import text_digest, with_lookup
from topictide.llm.shuffles import stage_and_release_shuffles, get_shuffle_partitions
from topictide.llm.tasks import make_batch_udf
from topictide.llm.union_find import find_connected_components, with_group
from topictide.operators.groups import Columns, apply_to_groups, null_safe_join

_CELL_KEYS = ["label", "width", "cell"]
_PRODUCT_ROWS = 128
# A vector's role in a cell. The values determine the order of the cell's blocks.
_CLIQUE, _RESIDENT, _VISITOR = range(3)
# Prevents rounding errors from adding a vector to a clique or skipping a neighboring cell.
_COSINE_MARGIN = 1e-9


@dataclass(frozen=True)
class CellIndex:
    """Settings for partitioning n vectors into about sqrt(n) k-means cells.

    These settings affect performance only, not the result.

    Attributes:
        sample_rows: Maximum number of vectors used to fit the centroids. All vectors are indexed.
        most_cells: Maximum number of centroids, which bounds the size of the broadcast model.
        iterations: Number of k-means iterations over the sample.
        block_rows: Upper bound on the average number of vectors per block.
    """

    sample_rows: int = 32_768
    most_cells: int = 4_096
    iterations: int = 8
    block_rows: int = 4_096

    def fit(self, sample: np.ndarray, num_vectors: int, threshold: float) -> np.ndarray:
        """Fit unit centroids for `num_vectors` vectors from a shuffled sample of unit vectors.

        Seeds are at least twice the `threshold` angle apart, the maximum separation between two
        near-duplicates of the same vector. Closer seeds would split a large duplicate cluster into
        cells that all replicate their vectors to each other.
        """
        seeds = sample[: min(math.isqrt(num_vectors), self.most_cells)]
        centroids = _drop_near_duplicates(seeds, 2 * max(threshold, 0) ** 2 - 1)
        for _ in range(self.iterations):
            sums = np.zeros_like(centroids)
            np.add.at(sums, _nearest(sample, centroids), sample)
            centroids = _normalize_rows(
                np.where(sums.any(axis=1, keepdims=True), sums, centroids)
            )
        return centroids


def dedup_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    index: CellIndex = CellIndex(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Group vectors that share a label and have a cosine similarity of at least `threshold`.

    Adds `n_links` (the number of other rows matched directly), `component_id` (the smallest id in
    the connected component) and `kept` (whether the row has that id). Similarity is computed in
    double precision, and the result equals that of an all-pairs comparison. If `label_col` is
    None, labels are ignored.

    A vector matches nothing if its label is null, or it is null, empty or zero, or contains a null
    or non-finite value. Vectors of different dimensions never match. Duplicate rows match each
    other and get identical results. A row with a null id can match but is never kept.
    """
    vector = col(vector_col).cast("array<double>")
    label = lit(0) if label_col is None else col(label_col)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    key = text_digest(
        to_json(struct(label.alias("label"), col(vector_col).alias("vector")))
    )
    distinct_df = stage_and_release_shuffles(
        vectors.filter(is_valid)
        .groupBy(
            key.alias("key"), label.alias("label"), col(vector_col).alias("vector")
        )
        .agg(F.min(id_col).alias("id"), count("*").alias("copies"))
    )

    matches = stage_and_release_shuffles(
        _find_similarity_edges(
            _with_cells(distinct_df, index, threshold), index, threshold
        )
    )
    edges = (
        matches.filter(col("key") != col("root"))
        .select("key", "root")
        .toDF("node", "other")
    )
    degrees = matches.groupBy("key").agg(F.sum("links").alias("links"))
    grouped = with_group(
        distinct_df.select("key", "id", "copies"),
        find_connected_components(edges),
        "key",
    )
    component_ids = grouped.groupBy("group").agg(F.min("id").alias("leader"))
    results = null_safe_join(grouped, component_ids, ["group"]).join(
        degrees, "key", "left"
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["leader"], col(id_col))
        return {
            "n_links": zeroifnull(result["links"]) + zeroifnull(result["copies"] - 1),
            "component_id": component_id,
            "kept": isnotnull(id_col) & (col(id_col) == component_id),
        }

    return with_lookup(vectors, key, results, build_output_columns)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow, leaving zero rows unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1)


def _normalize_and_project(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Normalize vectors, then zero-pad or truncate to `dim`, which never increases distances."""
    lengths = vectors.value_lengths().to_numpy()
    projected = np.zeros((len(vectors), dim))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        projected[rows, :length] = _normalize_rows(to_matrix(vectors.take(rows)))[
            :, :dim
        ]
    return projected


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(vectors), np.int32)
    for start in range(0, len(vectors), _PRODUCT_ROWS):
        rows = slice(start, start + _PRODUCT_ROWS)
        nearest[rows] = (vectors[rows] @ centroids.T).argmax(axis=1)
    return nearest


def _place(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> pa.StructArray:
    cosines = vectors @ centroids.T
    home_cells = cosines.argmax(axis=1).astype(np.int32)
    max_cosines = cosines.max(axis=1)
    # The distance from x to the boundary of cells a and b is (x.a - x.b) / sqrt(2 - 2 a.b), and
    # matching vectors are at most sqrt(2 - 2 threshold) apart.
    centroid_distances = 1 + _COSINE_MARGIN - centroids[home_cells] @ centroids.T
    is_near = (max_cosines[:, None] - cosines) ** 2 <= (
        max(1 - threshold, 0) + _COSINE_MARGIN
    ) * centroid_distances
    cells = to_list_array(
        pa.array(is_near.nonzero()[1], pa.int32()), is_near.sum(axis=1)
    )
    in_core = max_cosines >= math.sqrt(max(1 + threshold, 0) / 2) + _COSINE_MARGIN
    return pa.StructArray.from_arrays(
        [home_cells, cells, in_core], ["home", "cells", "in_core"]
    )


def _drop_near_duplicates(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the vectors whose cosine similarity to every earlier vector is below `threshold`."""
    keep_mask = np.ones(len(unit_vectors), bool)
    for start in range(0, len(unit_vectors), _PRODUCT_ROWS):
        rows = slice(start, start + _PRODUCT_ROWS)
        keep_mask[rows] = ~np.tril(
            unit_vectors[rows] @ unit_vectors.T >= threshold, start - 1
        ).any(axis=1)
    return unit_vectors[keep_mask]


def _with_cells(
    distinct_df: DataFrame, index: CellIndex, threshold: float
) -> DataFrame:
    """Fit the centroids on the vectors with the lowest digests, and add each vector's `cells`.

    `home` is the nearest cell, and `in_core` flags vectors within half the threshold angle of
    that cell's centroid.
    """
    spark = distinct_df.sparkSession
    num_vectors = distinct_df.count()
    # Downsample first so that each task does not send a full-size sample of its own.
    downsampled = distinct_df.filter(
        xxhash64("key") % max(num_vectors // index.sample_rows, 1) == 0
    )
    sample = (
        downsampled.orderBy("key")
        .limit(index.sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    dim = int(np.median(sample.value_lengths())) if len(sample) else 1
    centroids = index.fit(
        _normalize_rows(_normalize_and_project(sample, dim)), num_vectors, threshold
    )
    centroids_bc = spark.sparkContext.broadcast(centroids)

    def assign_cells(vectors: pa.ListArray) -> pa.StructArray:
        projected = _normalize_and_project(vectors, dim)
        chunks = np.split(
            projected, range(_PRODUCT_ROWS, len(projected), _PRODUCT_ROWS)
        )
        return pa.concat_arrays(
            [_place(chunk, centroids_bc.value, threshold) for chunk in chunks]
        )

    assign_cells_udf = make_batch_udf(
        spark, assign_cells, "struct<home:int, cells:array<int>, in_core:boolean>"
    )
    assigned_df = distinct_df.withColumns(
        {"place": assign_cells_udf(col("vector")), "width": size("vector")}
    )
    return stage_and_release_shuffles(
        assigned_df.select(*distinct_df.columns, "width", "place.*")
    )


def _find_similarity_edges(
    indexed_df: DataFrame, index: CellIndex, threshold: float
) -> DataFrame:
    """Return (key, links, root) rows: a partial match count and a vector in the same component."""
    num_assignments = indexed_df.agg(F.sum(size("cells"))).first()[0] or 0
    rows_per_partition = num_assignments // get_shuffle_partitions(
        indexed_df.sparkSession
    )
    block_rows = min(index.block_rows, max(rows_per_partition, _PRODUCT_ROWS))
    clique_keys = ["label", "width", "home", "in_core"]
    cliques = stage_and_release_shuffles(
        indexed_df.filter("in_core")
        .groupBy(*clique_keys)
        .agg(
            count("*").alias("size"),
            F.sum("copies").alias("rows"),
            F.min("key").alias("root"),
        )
        .filter(col("size") > block_rows)
    )
    joined_df = null_safe_join(indexed_df, cliques, clique_keys, "left")
    in_clique = col("root").isNotNull()
    clique_degree = (col("rows") - col("copies")).alias("links")
    block_matches = _compare_blocks(
        _blocks(joined_df.withColumn("in_clique", in_clique), block_rows), threshold
    )
    return block_matches.unionByName(
        joined_df.filter(in_clique).select("key", clique_degree, "root")
    )


def _blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every (low, high) block pair of a cell that includes its `block`.

    Clique members, residents and visitors are blocked separately. All blocks in a cell are paired,
    except clique with clique and visitor with visitor. In a vector's home cell, `earlier` lists
    the lower-numbered cells it is replicated to.
    """

    def make_block_id(role_col: str, block_index: Column) -> Column:
        return shiftleft(col(role_col).cast("long"), 32) + block_index

    is_visitor = col("cell") != col("home")
    assignments = vectors.withColumn("cell", explode("cells")).withColumn(
        "role",
        when(is_visitor, _VISITOR).when(col("in_clique"), _CLIQUE).otherwise(_RESIDENT),
    )
    role_keys = [*_CELL_KEYS, "role"]
    earlier_cells = F.filter("cells", lambda cell: cell < col("home"))
    block_counts = stage_and_release_shuffles(
        assignments.groupBy(*role_keys).agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
    )
    other_counts = block_counts.withColumnsRenamed(
        {"role": "other", "blocks": "other_blocks"}
    )
    needs_comparison = (col("role") != col("other")) | (col("role") == _RESIDENT)
    role_pairs = block_counts.join(other_counts, _CELL_KEYS).filter(needs_comparison)
    return (
        null_safe_join(
            assignments.withColumn("earlier", when(~is_visitor, earlier_cells)),
            role_pairs,
            role_keys,
        )
        .withColumn("block", make_block_id("role", pmod(xxhash64("key"), "blocks")))
        .withColumn("number", explode(sequence(lit(0), col("other_blocks") - 1)))
        .withColumn("partner", make_block_id("other", col("number")))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            *_CELL_KEYS,
            "low",
            "high",
            "block",
            "key",
            "copies",
            "vector",
            "home",
            "earlier",
        )
    )


def _compare_blocks(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return each matched vector's match count (`links`) and union-find `root` per block pair."""

    def compare_block_pair(pair: pa.Table) -> Columns:
        unit_vectors = _normalize_rows(to_matrix(pair["vector"]))
        copy_counts = pair["copies"].to_numpy()
        home_cells = pair["home"].to_numpy()
        earlier_cells = pair["earlier"].combine_chunks()
        num_rows = len(pair)
        num_left = np.count_nonzero(pair["block"].to_numpy() == pair["low"][0].as_py())
        right_start = 0 if pair["low"][0] == pair["high"][0] else num_left
        visited = np.zeros((num_rows, home_cells.max() + 1), bool)
        visited[
            earlier_cells.value_parent_indices().to_numpy(),
            earlier_cells.flatten().to_numpy(),
        ] = True
        degrees = np.zeros(num_rows, np.int64)
        roots = np.arange(num_rows)
        for start in range(0, num_left, _PRODUCT_ROWS):
            cosines = (
                unit_vectors[start : min(start + _PRODUCT_ROWS, num_left)]
                @ unit_vectors[right_start:].T
            )
            left, right = np.nonzero(cosines >= threshold) + np.array(
                [[start], [right_start]]
            )
            is_new = (left < right) & ~visited[left, home_cells[right]]
            left, right = left[is_new], right[is_new]
            np.add.at(degrees, left, copy_counts[right])
            np.add.at(degrees, right, copy_counts[left])
            roots = union_edges(roots, left, right)
        matched = np.flatnonzero(degrees)
        keys = pair["key"]
        return {
            "key": keys.take(matched),
            "links": degrees[matched],
            "root": keys.take(roots[matched]),
        }

    schema = "key binary, links bigint, root binary"
    matches = apply_to_groups(
        blocks,
        [*_CELL_KEYS, "low", "high"],
        compare_block_pair,
        schema,
        ["block", "key"],
    )
    return matches.select("key", "links", "root")
