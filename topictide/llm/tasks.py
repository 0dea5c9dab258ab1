"""Helpers for processing text in Python workers with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024
_SLICE_BYTES, _ROW_BYTES = 64 * 1024, 8


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which must return a list or array with one value per row.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it twice.
    """
    use_small_batches(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(values: pa.Array) -> pa.Array:
        results = pa.array(func(values), arrow_type)
        # Arrow's memory pool would otherwise retain its peak allocation for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(process_batch, spark_type).asNondeterministic()


class WorkerSingleton:
    """An object built from broadcast data once per Python worker and reused across its tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        """Broadcast `arguments` for `factory`. The caller is responsible for bounding their size."""
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts whose intermediate arrays fit in the CPU cache."""
    row_bytes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    slice_ids = (np.cumsum(row_bytes) - row_bytes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into non-empty tables of about `target_rows` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_rows = 0
            yield table
    if n_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()
