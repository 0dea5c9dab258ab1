"""Find the few hashes shared between texts in a large set of mostly unique hashes.

Signatures and anchors outnumber documents a hundredfold, and nearly all occur once. They are
packed into arrays, one row per hash bucket, which is much cheaper to shuffle than a row per entry.

A hot hash cannot skew its bucket, because each input chunk sends only its first entry there. The
chunk's other entries for that hash are already known to collide and are spread over all partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from topictide.kernels.arrow import to_list_array
from topictide.kernels.runs import run_starts
from topictide.llm.hashing import mix64
from topictide.llm.shuffles import get_shuffle_partitions
from topictide.llm.tasks import coalesce_batches, iter_text_slices, use_small_batches
from topictide.operators.groups import Columns, apply_to_groups

_CHUNK_ENTRIES = 500_000
_BUCKET_ENTRIES = 500_000
_SPREAD_ENTRIES = 2_000


def find_hash_collisions(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Columns],
    schema: str,
    expected_entries: float,
) -> DataFrame:
    """Return every entry that shares its hash with a different entry, at least once each.

    `texts` has a binary `text` column and its 64-bit hash, `handle`. `extract_entries` maps a small
    batch of these rows to entries with a `bucket` column (32 hash bits) and the columns in `schema`:
    `key` (more hash bits), followed by the columns that identify an entry. In the result, `bucket`
    and `key` together identify the hash. `expected_entries` is an estimate used to size the buckets.
    """
    spark = texts.sparkSession
    use_small_batches(spark)
    # Every task emits a packed row for every bucket, so use only enough buckets to balance the load.
    n_buckets = max(
        math.ceil(expected_entries / _BUCKET_ENTRIES), 2 * get_shuffle_partitions(spark)
    )
    entry_schema = StructType.fromDDL(f"bucket int, {schema}")
    array_fields = [
        StructField(field.name, ArrayType(field.dataType)) for field in entry_schema
    ]

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = batch.take(run_starts(batch["handle"].to_numpy()))
            for row_slice in iter_text_slices(distinct["text"]):
                entries = extract_entries(distinct[row_slice])
                yield pa.record_batch(
                    {**entries, "bucket": entries["bucket"] % n_buckets}
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(iter_entries(batches), _CHUNK_ENTRIES):
            yield from _build_shuffle_batches(chunk.select(entry_schema.names))

    # Sorting keeps chunk boundaries deterministic across task retries and makes duplicates adjacent.
    sorted_texts = texts.sortWithinPartitions("handle")
    packed = sorted_texts.mapInArrow(
        pack_partition, StructType([StructField("route", LongType()), *array_fields])
    )
    return apply_to_groups(packed, ["route"], _extract_collisions, entry_schema).drop(
        "route"
    )


def split_hashes(hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Split 64-bit hashes into `bucket` and `key`, for use where false positives only cost time."""
    return {"bucket": (hashes >> 32).astype(np.int32), "key": hashes.astype(np.int32)}


def _first_and_colliding_indices(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one entry per hash, and of entries that collide with a different one."""
    bucket, key, *id_columns = (column.to_numpy() for column in entries.columns)
    order = np.argsort((bucket.astype(np.int64) << 32) + key)
    starts = run_starts(bucket[order], key[order])
    first_idx = np.repeat(order[starts], np.diff(starts, append=len(order)))
    other_idx, first_idx = order[order != first_idx], first_idx[order != first_idx]
    differs = np.any(
        [column[other_idx] != column[first_idx] for column in id_columns], axis=0
    )
    return order[starts], np.concatenate(
        [other_idx[differs], np.unique(first_idx[differs])]
    )


def _build_shuffle_batches(entries: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield packed rows: one entry per hash routed by bucket, known collisions on negative routes."""
    first_idx, colliding_idx = _first_and_colliding_indices(entries)
    bucket = entries["bucket"].to_numpy()
    first_idx = first_idx[np.argsort(bucket[first_idx], kind="stable")]
    starts = run_starts(bucket[first_idx])
    null_buckets = pa.nulls(len(starts), pa.list_(pa.int32()))
    yield _pack(entries.take(first_idx), starts, bucket[first_idx[starts]]).set_column(
        1, "bucket", null_buckets
    )
    if len(colliding_idx):
        starts = np.arange(0, len(colliding_idx), _SPREAD_ENTRIES)
        salted_routes = (
            mix64(entries["handle"].to_numpy()[colliding_idx[starts]] + starts) >> 1
        )
        yield _pack(entries.take(colliding_idx), starts, ~salted_routes)


def _pack(entries: pa.Table, starts: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
    lengths = np.diff(starts, append=len(entries))
    arrays = [
        to_list_array(column.combine_chunks(), lengths) for column in entries.columns
    ]
    return pa.record_batch(
        [routes.astype(np.int64), *arrays], ["route", *entries.column_names]
    )


def _extract_collisions(parcels: pa.Table) -> Columns:
    route = parcels["route"][0].as_py()
    entries = {
        name: pc.list_flatten(parcels[name]) for name in parcels.column_names[1:]
    }
    if route < 0:
        return entries
    entries["bucket"] = pa.array(np.full(len(entries["key"]), route, np.int32))
    _, colliding_idx = _first_and_colliding_indices(pa.table(entries))
    return {name: column.take(colliding_idx) for name, column in entries.items()}
