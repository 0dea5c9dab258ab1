"""Joins and grouped operations that stay distributed under key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topictide.functions.scalars import descending_sort_key
from topictide.kernels.arrow import coalesce_batches, split_by_key
from topictide.session import materialize
from topictide.settings import Limits

Transform = Callable[[DataFrame], DataFrame]
Columns = Mapping[str, Sequence]


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other.

    Each side gets its own exchange, even if it was just grouped by the join keys. Adaptive query
    execution needs this plan shape to split a skewed partition.
    """
    if not join_keys:
        raise ValueError("a join needs at least one column")
    aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def stack(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def get_latest_rows(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` per key, using map-side partial aggregation."""
    latest = max_by(struct(*rows.columns), order_by).alias("latest")
    return rows.groupBy(*keys).agg(latest).select("latest.*")


def apply_to_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `func` to each group, sorted by `order_by`. The caller must bound the group size.

    The result contains the keys and the columns of `schema`. Unlike `applyInArrow`, this batches
    small groups for transfer to and from Python, where per-group overhead would otherwise dominate.
    """
    keys = list(keys)
    value_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = StructType([*rows.select(*keys).schema, *value_schema]).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    first_column = value_schema.names[0]

    def map_group(group: pa.Table) -> pa.Table:
        columns = func(group)
        first_row_idx = np.zeros(len(columns[first_column]), np.int64)
        key_columns = {key: group[key].take(first_row_idx) for key in keys}
        return pa.table({**columns, **key_columns}, schema=arrow_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(map(map_group, split_by_key(batches, keys)))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(map_partition, output_schema)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if its measured size is within limits."""
    n_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return (
        broadcast(rows)
        if n_bytes <= Limits.of(rows.sparkSession).broadcast_bytes
        else rows
    )


def route_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    small: Transform,
    large: Transform,
    limit: int | None = None,
) -> DataFrame:
    """Count rows per key, then apply `small` to keys that fit in one task and `large` to the rest.

    The two transforms must be equivalent. `large` is called only if a key exceeds the limit.
    """
    limit = limit or Limits.of(rows.sparkSession).task_rows
    hot_keys = materialize(
        rows.groupBy(*keys).count().where(col("count") > limit).select(*keys)
    )
    if hot_keys.isEmpty():
        return small(rows)
    hot_keys = broadcast_if_small(hot_keys)
    return small(null_safe_join(rows, hot_keys, keys, "left_anti")).unionByName(
        large(null_safe_join(rows, hot_keys, keys, "left_semi"))
    )


class SaltedBlocks:
    """Salts each key's rows into blocks of roughly `Limits.tile_rows` rows."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Compute the number of blocks for each key from its row count."""
        n_blocks = ceil(F.count("*") / Limits.of(rows.sparkSession).tile_rows).alias(
            "_blocks"
        )
        self._keys = keys
        self._counts = materialize(rows.groupBy(*keys).agg(n_blocks))

    def deal(self, rows: DataFrame, hash_column: str, name: str = "block") -> DataFrame:
        """Assign each row to one of its key's blocks; equal `hash_column` values share a block."""
        block = pmod(xxhash64(hash_column), "_blocks")
        return (
            null_safe_join(rows, self._counts, self._keys)
            .withColumn(name, block)
            .drop("_blocks")
        )

    def copy(self, rows: DataFrame, name: str = "block") -> DataFrame:
        """Replicate each row to all of its key's blocks."""
        block = explode(sequence(lit(0), col("_blocks") - 1))
        return (
            null_safe_join(rows, self._counts, self._keys)
            .withColumn(name, block)
            .drop("_blocks")
        )


def get_top_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows per key, with their rank in `place`.

    Spark applies the limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", rank).where(col("place") <= count)


def commonest(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the mode of `column` per key, ignoring nulls and breaking ties by smallest value."""
    counts = rows.where(col(column).isNotNull()).groupBy(*keys, column).count()
    mode = F.min(struct(descending_sort_key(col("count")), column))[column]
    return counts.groupBy(*keys).agg(mode.alias(column))
