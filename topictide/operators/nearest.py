"""Exact nearest-centroid join.

A model within the broadcast size limit is broadcast, so the search needs no shuffle. A larger
model is partitioned into tiles and each key's rows into blocks, so a task holds one bounded block
and one bounded tile regardless of key size. Tasks emit only the nearest neighbours, not all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from topictide.functions.vectors import summary_mean
from topictide.kernels.arrow import to_list_array
from topictide.kernels.geometry import ROUNDING_TOLERANCE
from topictide.kernels.index import CentroidIndex, SearchOptions, build_index_arrays
from topictide.operators.groups import (
    Columns,
    apply_to_groups,
    broadcast_if_small,
    null_safe_join,
    stack,
)
from topictide.session import materialize, stage
from topictide.settings import Limits

NEAREST = SearchOptions()


def compute_centroids(model: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the `cf_id` and `centroid` of each cluster summary, plus `extra_cols` such as keys."""
    return model.select(*extra_cols, "cf_id", summary_mean().alias("centroid"))


def assign_clusters(
    df: DataFrame,
    centroids: DataFrame,
    id_cols: Sequence[str],
    keys: Sequence[str] = (),
    tie: float = 0.0,
) -> DataFrame:
    """Add the `cf_id` and `distance` of the nearest centroid within each row's key.

    There is no distance threshold. Both are null if the row has no `vector` or its key has no
    centroid.
    """
    results = NeighbourSearch(centroids, keys, SearchOptions(tie=tie)).find(df, id_cols)
    return with_first_neighbour(results)


def with_first_neighbour(df: DataFrame) -> DataFrame:
    """Replace the `neighbours` array with the fields of its first element."""
    nearest = df.withColumn("neighbours", get("neighbours", 0))
    return nearest.select("*", "neighbours.*").drop("neighbours")


class NeighbourSearch:
    """Nearest-neighbour search over a model, reusable across DataFrames or micro-batches."""

    def __init__(
        self,
        centroids: DataFrame,
        keys: Sequence[str] = (),
        wanted: SearchOptions = NEAREST,
    ) -> None:
        """Estimate the size of `centroids` (keys, cf_id, centroid, ...) and broadcast if small."""
        spark = centroids.sparkSession
        self._keys = list(keys)
        self._wanted = wanted
        self._limits = Limits.of(spark)
        metadata = centroids.drop("centroid", *keys)
        self._result_type = ArrayType(
            metadata.schema.toNullable().add("distance", "double")
        )
        self._model = centroids.select(*self._tags(), "centroid", *metadata.columns)

        metadata_json = to_json(struct("_group", "_side", *metadata.columns))
        size_bytes = self._model.agg(
            F.sum(size("centroid") * 8 + octet_length(metadata_json))
        ).first()[0]
        self._shared = None
        if (size_bytes or 0) <= self._limits.broadcast_bytes:
            self._shared = spark.sparkContext.broadcast(
                build_index_arrays(self._model.toArrow())
            )

    @property
    def in_place(self) -> bool:
        """Whether the model is broadcast, so that searches need no shuffle."""
        return self._shared is not None

    def find(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add `neighbours`: the centroids nearest to each row's `vector`, as an array of structs.

        Each struct holds the centroid's metadata columns and its Euclidean `distance`.
        `id_cols` must uniquely identify the rows within a key.
        """
        if self._shared is not None:
            return self._find_in_place(df, array(self._tags()[0]))
        join_keys = [*self._keys, *id_cols]
        search_cols = {*join_keys, "vector", self._wanted.apart}
        selected_cols = [name for name in df.columns if name in search_cols]
        if selected_cols == df.columns:
            return self._find_in_tiles(df, id_cols)
        # Join other columns, such as text, back afterwards to avoid replicating them to every tile.
        df = stage(df)
        results = self._find_in_tiles(df.select(*selected_cols), id_cols)
        return null_safe_join(df, results.select(*join_keys, "neighbours"), join_keys)

    def find_among(
        self, df: DataFrame, id_cols: Sequence[str], key_values: Column
    ) -> DataFrame:
        """Like `find`, but search the centroids of every key in the `key_values` array.

        The model must have exactly one key column, which `df` must not contain.
        """
        (key,) = self._keys
        if self._shared is None:
            results = self._find_in_tiles(
                df.withColumn(key, explode(key_values)), id_cols
            )
            return _merge_neighbours(results.drop(key), id_cols, self._wanted)
        groups = transform(key, lambda value: to_json(struct(value.alias(key))))
        return self._find_in_place(df.withColumn(key, key_values), groups).drop(key)

    def _find_in_place(self, df: DataFrame, groups: Column) -> DataFrame:
        broadcast_index = self._shared
        options = self._wanted

        @arrow_udf(self._result_type)
        def find_neighbours(
            groups: pa.Array, sides: pa.Array, vectors: pa.Array
        ) -> pa.Array:
            return CentroidIndex(*broadcast_index.value, options).search(
                groups, sides, vectors
            )

        # Mark the UDF nondeterministic so the optimizer does not copy it into downstream filters.
        search_udf = find_neighbours.asNondeterministic()
        return df.withColumn(
            "neighbours", search_udf(groups, self._tags()[1], "vector")
        )

    def _tags(self) -> list[Column]:
        """Serialize the keys as `_group` and the `apart` column as `_side`, both non-null."""
        apart_cols = [self._wanted.apart] if self._wanted.apart else []
        return [
            (to_json(struct(*columns)) if columns else lit("")).alias(name)
            for name, columns in (("_group", self._keys), ("_side", apart_cols))
        ]

    def _find_in_tiles(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        tagged, model = self._with_grid(df.select("*", *self._tags()))
        cell_keys = ["_grid", "_block", "_tile"]
        options = self._wanted
        blocks = _place(tagged, id_cols, "_block", "_tile").select(
            *cell_keys, struct("*").alias("row")
        )
        tiles = _place(model, ["cf_id"], "_tile", "_block").select(
            *cell_keys, struct(*self._model.columns).alias("summary")
        )

        def search_cell(table: pa.Table) -> Columns:
            block, tile = (
                table[name].drop_null().combine_chunks() for name in ("row", "summary")
            )
            index = CentroidIndex(
                *build_index_arrays(pa.Table.from_struct_array(tile)), options
            )
            groups = to_list_array(block.field("_group"), [1] * len(block))
            neighbours = index.search(
                groups, block.field("_side"), block.field("vector")
            )
            return {
                "neighbours": neighbours,
                **dict(zip(block.type.names, block.flatten())),
            }

        schema = StructType(list(df.schema)).add("neighbours", self._result_type)
        partial_results = apply_to_groups(
            stack(blocks, tiles), cell_keys, search_cell, schema
        ).drop(*cell_keys)
        return _merge_neighbours(partial_results, [*self._keys, *id_cols], options)

    def _with_grid(self, df: DataFrame) -> list[DataFrame]:
        """Add the grid id and its block and tile counts to both `df` and the model.

        Each large key gets its own grid. Small keys are hashed into shared single-cell grids of
        about one block each, which avoids a Python call per key.
        """
        tile_rows = self._limits.tile_rows
        combined = df.select("_group", lit(True).alias("is_row")).unionByName(
            self._model.select("_group", lit(False).alias("is_row"))
        )
        partition_counts = [
            greatest(ceil(count_if(condition) / tile_rows), lit(1)).alias(name)
            for name, condition in (
                ("_blocks", col("is_row")),
                ("_tiles", ~col("is_row")),
            )
        ]
        if not self._keys:
            global_grid = (
                combined.agg(*partition_counts, lit(0).alias("_grid")).first().asDict()
            )
            grid_cols = {name: lit(value) for name, value in global_grid.items()}
            return [side_df.withColumns(grid_cols) for side_df in (df, self._model)]

        sizes = materialize(
            combined.groupBy("_group").agg(*partition_counts, count("*").alias("size"))
        )
        is_large = col("_blocks") * col("_tiles") > 1
        n_shared_grids = (
            sizes.filter(~is_large).agg(F.sum("size")).first()[0] or 0
        ) // tile_rows + 1
        large_groups = broadcast_if_small(sizes.filter(is_large).drop("size"))
        grid_id = when(is_large, xxhash64("_group")).otherwise(
            xxhash64("_group") % n_shared_grids
        )
        return [
            null_safe_join(side_df, large_groups, ["_group"], "left")
            .fillna(1, ["_blocks", "_tiles"])
            .withColumn("_grid", grid_id)
            for side_df in (df, self._model)
        ]


def _place(
    df: DataFrame, id_cols: Sequence[str], hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each row to a grid position on `hash_axis` and replicate it along `replica_axis`."""
    return (
        df.withColumn(hash_axis, pmod(xxhash64(*id_cols), col(f"{hash_axis}s")))
        .withColumn(
            replica_axis, explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        )
        .drop("_blocks", "_tiles")
    )


def _merge_neighbours(
    partial_results: DataFrame, id_cols: Sequence[str], wanted: SearchOptions
) -> DataFrame:
    """Merge the results from each model partition, keeping each row's nearest neighbours."""
    extra_cols = [
        name for name in partial_results.columns if name not in (*id_cols, "neighbours")
    ]
    min_distance = F.min(array_min("neighbours.distance"))
    merged = partial_results.groupBy(*id_cols).agg(
        *[first(name).alias(name) for name in extra_cols],
        flatten(collect_list("neighbours")).alias("neighbours"),
        (min_distance + (wanted.tie + ROUNDING_TOLERANCE)).alias("_reach"),
    )

    def with_sort_key(neighbour: Column) -> Column:
        rank = greatest(neighbour["distance"], col("_reach")).alias("rank")
        return struct(rank, neighbour["cf_id"].alias("age"), neighbour.alias("found"))

    top_k = F.slice(sort_array(transform("neighbours", with_sort_key)), 1, wanted.count)
    return merged.withColumn("neighbours", top_k["found"]).select(
        *partial_results.columns
    )
