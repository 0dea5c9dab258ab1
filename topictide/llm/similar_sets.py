"""Cluster texts with similar shingle sets by signature, without materializing candidate pairs.

Texts that share a signature are assigned to the *neighbourhood* of the one with the lowest hash
(the pivot). This co-locates every candidate pair while replicating each text only a few times,
however many signatures it has. A task computes exact Jaccard similarities within a neighbourhood
and returns only a spanning forest.

Large neighbourhoods are split into tiles of bounded size, with the most central text replicated to
every tile. This connects a group of near-duplicates in linear time. Texts that remain in different
components are then compared across tiles, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    explode,
    first,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topictide.kernels.arrow import coalesce_batches
from topictide.kernels.linking import union_edges
from topictide.llm.collisions import find_hash_collisions, split_hashes
from topictide.llm.columns import text_digest
from topictide.llm.shuffles import semi_join_on_key, stage_and_release_shuffles
from topictide.llm.tasks import iter_text_slices
from topictide.llm.union_find import find_connected_components, with_group
from topictide.operators.groups import Columns, null_safe_join

TILE_BYTES = 1024 * 1024

# Per-row overhead added to each text's size, which also limits the number of rows in a tile.
_ROW_BYTES = 1024
_PRODUCT_COLUMNS = 2048
_EDGE_SCHEMA = "node binary, other binary"

# Takes a tile's pivot, digests and shingle sets, and returns output columns or None.
TileFunction = Callable[[int, Sequence[bytes], Sequence[np.ndarray]], list | None]


class SignatureScheme(Protocol):
    """Interface for computing shingle sets and the signatures that similar sets share."""

    percent: int

    def shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes."""

    def signatures(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit signatures of `texts` and the text index of each signature."""


def find_similar_groups(
    texts: DataFrame,
    scheme: SignatureScheme,
    estimated_signatures: float,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Map the digest of each `text` (node) to the lowest digest in its component (other).

    Duplicate texts are allowed, but every text must have at least one shingle.
    `estimated_signatures` is the approximate signature count across all texts.
    """
    texts = texts.select(xxhash64("text").alias("handle"), col("text").cast("binary"))
    members = _find_candidate_neighbourhoods(texts, scheme, estimated_signatures)
    num_members = members.count()
    text_lookup = semi_join_on_key(texts, members, "handle").distinct()
    row_bytes = octet_length("text").cast("long") + _ROW_BYTES
    text_lookup = stage_and_release_shuffles(
        text_lookup.withColumns({"digest": text_digest("text"), "weight": row_bytes})
    )
    members = members.join(text_lookup.drop("text"), "handle")

    def count_tiles(weight_col: Column | str) -> Column:
        return ceil(F.sum(least(weight_col, lit(tile_bytes // 2))) / tile_bytes)

    def find_edges(assignments: DataFrame) -> DataFrame:
        return _apply_to_tiles(
            assignments,
            text_lookup,
            scheme,
            partial(_build_spanning_forest, scheme.percent),
            _EDGE_SCHEMA,
        )

    tile_layout = members.groupBy("pivot").agg(
        count_tiles("weight").alias("tiles"),
        F.max(struct("reach", "handle"))["handle"].alias("hub"),
    )
    members = stage_and_release_shuffles(
        null_safe_join(members, tile_layout, ["pivot"]), num_members
    )
    tile_indices = when(
        col("handle") == col("hub"), _all_tile_indices("tiles")
    ).otherwise(array(_hash_tile_index("tiles")))
    tile_assignments = members.withColumn("tile", explode(tile_indices))
    components = find_connected_components(
        stage_and_release_shuffles(find_edges(tile_assignments), num_members)
    )

    multi_tile_members = members.where(col("tiles") > 1)
    num_multi_tile = multi_tile_members.count()
    if (
        num_multi_tile == 0
        or (
            unresolved := stage_and_release_shuffles(
                _find_unresolved_members(multi_tile_members, components), num_multi_tile
            )
        ).count()
        == 0
    ):
        return components
    grid_assignments = _assign_tile_grid(
        stage_and_release_shuffles(
            _prune_candidates(unresolved, text_lookup, scheme), num_multi_tile
        ),
        count_tiles,
    )
    return find_connected_components(
        stage_and_release_shuffles(
            find_edges(grid_assignments).unionByName(components), num_members
        )
    )


def iter_shingle_sets(
    texts: pa.BinaryArray, scheme: SignatureScheme
) -> Iterator[np.ndarray]:
    """Yield each text's shingle set, processing the batch in small slices."""
    for text_slice in iter_text_slices(texts):
        yield from scheme.shingles(texts[text_slice].to_pylist())


def _find_candidate_neighbourhoods(
    texts: DataFrame, scheme: SignatureScheme, estimated_signatures: float
) -> DataFrame:
    """Return (pivot, handle, reach) rows, where `reach` counts a text's signature matches."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        hashes, text_indices = scheme.signatures(batch["text"].to_pylist())
        return {**split_hashes(hashes), "handle": batch["handle"].take(text_indices)}

    collisions = stage_and_release_shuffles(
        find_hash_collisions(
            texts, compute_signatures, "key int, handle bigint", estimated_signatures
        )
    )
    signature_cols = ["bucket", "key"]
    pivots = collisions.groupBy(*signature_cols).agg(
        F.min("handle").alias("pivot"), count("*").alias("n")
    )
    members = null_safe_join(collisions, pivots, signature_cols).groupBy(
        "pivot", "handle"
    )
    match_count = F.sum(F.sum("n")).over(Window.partitionBy("handle"))
    return stage_and_release_shuffles(
        members.agg(match_count.alias("reach")), collisions.count()
    )


def _all_tile_indices(num_tiles_col: str) -> Column:
    return sequence(lit(0), col(num_tiles_col) - 1)


def _hash_tile_index(num_tiles_col: str) -> Column:
    return pmod(xxhash64("pivot", "digest"), num_tiles_col)


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component neighbourhoods; `stray` flags those outside the largest."""
    members = with_group(members, components, "digest")
    largest_components = (
        members.groupBy("pivot", "group")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "group"))["group"].alias("core"),
            count("*").alias("groups"),
        )
    )
    return null_safe_join(
        members, largest_components.where(col("groups") > 1), ["pivot"]
    ).select(
        "pivot",
        "digest",
        "weight",
        "tiles",
        (col("group") != col("core")).alias("stray"),
    )


def _prune_candidates(
    members: DataFrame, text_lookup: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Drop members with too many unshared shingles to match anything in their neighbourhood.

    This eliminates neighbourhoods whose texts share only a common passage.
    """

    def index_shingles(
        pivot: int, digests: Sequence[bytes], sets: Sequence[np.ndarray]
    ) -> list:
        """List a tile's shingles; for unshared ones, add the text's digest and unshared limit."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles, first_indices, counts = np.unique(
            np.concatenate(sets), True, return_counts=True
        )
        text_indices = pa.array(
            np.searchsorted(np.cumsum(sizes), first_indices, "right"), mask=counts > 1
        )
        max_unshared = pa.array(sizes * (100 - scheme.percent) // 100).take(
            text_indices
        )
        pivots = np.full(len(shingles), pivot)
        return [
            pivots,
            shingles.view(np.int64),
            pa.array(digests).take(text_indices),
            max_unshared,
        ]

    schema = "pivot bigint, shingle bigint, digest binary, spare bigint"
    below_threshold = (
        _apply_to_tiles(
            members.withColumn("tile", _hash_tile_index("tiles")),
            text_lookup,
            scheme,
            index_shingles,
            schema,
        )
        .groupBy("pivot", "shingle")
        .agg(
            count("*").alias("tiles"),
            *(first(name).alias(name) for name in ("digest", "spare")),
        )
        .where(col("tiles") == 1)
        .groupBy("pivot", "digest", "spare")
        .count()
        .where(col("count") > col("spare"))
    )
    return members.join(below_threshold, ["pivot", "digest"], "left_anti")


def _assign_tile_grid(
    members: DataFrame, count_tiles: Callable[[Column | str], Column]
) -> DataFrame:
    """Assign grid tiles so each row of `stray` members is compared with each column of members."""
    stray_weight = when(col("stray"), col("weight")).otherwise(0)
    grid = members.groupBy("pivot").agg(
        count_tiles(stray_weight).alias("rows"), count_tiles("weight").alias("columns")
    )
    members = null_safe_join(members, grid.where(col("rows") > 0), ["pivot"])
    width = col("columns")
    column_tiles = transform(
        _all_tile_indices("rows"), lambda row: row * width + _hash_tile_index("columns")
    )
    row_tiles = transform(
        _all_tile_indices("columns"),
        lambda column: _hash_tile_index("rows") * width + column,
    )
    tile_indices = when(col("stray"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return members.withColumn("tile", explode(tile_indices))


def _apply_to_tiles(
    assignments: DataFrame,
    text_lookup: DataFrame,
    scheme: SignatureScheme,
    tile_func: TileFunction,
    schema: str,
) -> DataFrame:
    """Join texts to (pivot, tile, digest) rows and apply `tile_func` to each digest-sorted tile."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            key_values = [
                np.asarray(batch[name]).tolist() for name in ("pivot", "tile", "digest")
            ]
            yield from zip(*key_values, iter_shingle_sets(batch["text"], scheme))

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for (pivot, _), tile in groupby(iter_members(batches), itemgetter(0, 1)):
            _, _, digests, sets = zip(*tile)
            if columns := tile_func(pivot, digests, sets):
                yield pa.Table.from_arrays(columns, schema=arrow_schema)

    tiles = assignments.join(text_lookup, "digest").select(
        "pivot", "tile", "digest", "text"
    )
    sorted_tiles = tiles.repartition("pivot", "tile").sortWithinPartitions(
        "pivot", "tile", "digest"
    )
    return sorted_tiles.mapInArrow(
        lambda batches: coalesce_batches(process_tiles(batches)), schema
    )


def _build_spanning_forest(
    percent: int, _pivot: int, digests: Sequence[bytes], sets: Sequence[np.ndarray]
) -> list | None:
    """Return edges from each text to the first in its component, using exact Jaccard similarity."""
    if len(sets) == 2:
        overlap = len(np.intersect1d(*sets, assume_unique=True))
        return (
            [digests[1:], digests[:1]]
            if _meets_jaccard_threshold(overlap, *map(len, sets), percent)
            else None
        )
    roots = union_edges(
        np.arange(len(sets)), *_find_similar_pairs(sets, percent)
    ).tolist()
    return list(
        zip(*((digests[i], digests[root]) for i, root in enumerate(roots) if i != root))
    )


def _meets_jaccard_threshold(overlap, size, other_size, percent: int):
    return 100 * overlap >= percent * (size + other_size - overlap)


def _find_similar_pairs(
    sets: Sequence[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs, counting overlaps with incidence matrix products over shared shingles."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    rows, (columns, _) = np.repeat(np.arange(len(sets)), sizes), pd.factorize(
        np.concatenate(sets)
    )
    is_shared = np.bincount(columns) > 1
    is_candidate = 100 * np.bincount(rows, is_shared[columns]) >= percent * sizes
    candidates = np.flatnonzero(is_candidate)
    num_shared = is_shared.sum()
    keep_mask = is_shared[columns] & is_candidate[rows]
    rows = np.cumsum(is_candidate)[rows[keep_mask]] - 1
    columns = np.cumsum(is_shared)[columns[keep_mask]] - 1

    overlaps = np.zeros((len(candidates), len(candidates)), np.int64)
    for start in range(0, num_shared, _PRODUCT_COLUMNS):
        width = min(_PRODUCT_COLUMNS, num_shared - start)
        in_block = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(candidates), width), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int16)
    is_similar = _meets_jaccard_threshold(
        overlaps, sizes[candidates, None], sizes[candidates], percent
    )
    left, right = np.nonzero(np.tril(is_similar, -1))
    return candidates[left], candidates[right]
