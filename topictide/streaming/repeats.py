"""Streaming deduplication and exact distinct counts over an unbounded time range.

There is no watermark, because a duplicate may be arbitrarily late. The state store keeps one key
per distinct row, so large streams should use RocksDB.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping one row per key.

    Streaming `dropDuplicates` shuffles every row, so each Arrow batch is deduplicated locally
    first. A heavily duplicated key is then shuffled only once per Arrow batch.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = numbered.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def count_rows_and_distinct(
    df: DataFrame, keys: Sequence[str], distinct_col: str, *aggregates: Column
) -> DataFrame:
    """Compute `n_rows`, the exact `n_distinct` of `distinct_col`, and extra aggregates per key.

    Streams do not support distinct aggregates, so each value's first occurrence adds a marker row.
    The extra aggregates must ignore nulls, because non-key input columns are null in marker rows.
    """
    dedup_keys = [*keys, distinct_col]
    markers = deduplicate_stream(df.select(*dedup_keys), dedup_keys).select(
        *keys, lit(True).alias("_marker")
    )
    return (
        df.unionByName(markers, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count_if(col("_marker").isNull()).alias("n_rows"),
            count("_marker").alias("n_distinct"),
            *aggregates,
        )
    )
