"""Window functions that use range partitioning when a key is too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from topictide.functions.scalars import descending_sort_key
from topictide.operators.groups import route_by_size, stack
from topictide.session import materialize

Order = Sequence[Column | str]
Aggregate = Callable[[str], Column]


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key. `order_by` must be unique within a key."""
    counted = sum_before(df, keys, order_by, lit(1), output_col)
    return counted.withColumn(output_col, col(output_col) + 1)


def sum_before(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the running sum of `value` within each key, excluding the current row."""
    summed = _aggregate_preceding_rows(
        df.withColumn(output_col, value), keys, order_by, output_col, F.sum
    )
    return summed.withColumn(output_col, coalesce(output_col, lit(0)))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add `previous`: a struct of `order_col` and `columns` from the key's prior row, or null."""
    tagged = df.withColumn("previous", struct(order_col, *columns))
    return _aggregate_preceding_rows(tagged, keys, [order_col], "previous", F.max)


def with_next(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add the value of the integer column `order_col` in the key's next row, or null."""
    tagged = df.withColumn(output_col, col(order_col))
    return _aggregate_preceding_rows(
        tagged, keys, [descending_sort_key(col(order_col))], output_col, F.min
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    aggregate: Aggregate,
) -> DataFrame:
    """Replace `value_col` with an associative aggregate of it over the key's preceding rows."""

    def aggregate_by_key(subset: DataFrame) -> DataFrame:
        return subset.withColumn(
            value_col, aggregate(value_col).over(_preceding_rows_window(keys, order_by))
        )

    def aggregate_by_range(subset: DataFrame) -> DataFrame:
        # Prepend a row to each range with the aggregate of all preceding ranges. The checkpoint
        # fixes the sampled range bounds, which must be the same for both reads of `ranges`.
        ranges = materialize(
            subset.repartitionByRange(*keys, *order_by).withColumn(
                "_range", spark_partition_id()
            )
        )
        prefix_aggregates = (
            ranges.groupBy(*keys, "_range")
            .agg(aggregate(value_col).alias(value_col))
            .withColumn(
                value_col,
                aggregate(value_col).over(_preceding_rows_window(keys, ["_range"])),
            )
            .withColumn("_opening", lit(True))
        )
        window = _preceding_rows_window(
            [*keys, "_range"], [asc_nulls_last("_opening"), *order_by]
        )
        return (
            stack(ranges, prefix_aggregates)
            .withColumn(value_col, aggregate(value_col).over(window))
            .filter(col("_opening").isNull())
            .drop("_range", "_opening")
        )

    return route_by_size(df, keys, small=aggregate_by_key, large=aggregate_by_range)


def _preceding_rows_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
