"""Conversions between Arrow batches, list columns and matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topictide.kernels.runs import run_starts

_BATCH_ROWS = 10_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows of a float64 matrix. Vectors must be non-null and of equal length."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) > 1 or None in lengths:
        raise ValueError(f"vectors must all have one length, but have {lengths}")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(
        len(vectors), max(lengths, default=0)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def to_list_array(values: pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_tuples(table: pa.Table, column_names: Iterable[str]) -> list[tuple]:
    """Return the selected columns as a list of row tuples."""
    return list(zip(*(table[name].to_numpy().tolist() for name in column_names)))


def to_records(table: pa.Table) -> list[dict]:
    """Convert rows to dicts. Several times faster than `to_pylist` for columns without nulls."""

    def column_to_list(column: pa.ChunkedArray) -> list:
        if column.null_count == len(column):
            return [None] * len(column)
        return column.to_pylist() if column.null_count else column.to_numpy().tolist()

    column_names = table.column_names
    return [
        dict(zip(column_names, row)) for row in zip(*map(column_to_list, table.columns))
    ]


def to_columns(rows: Sequence[tuple], column_names: Sequence[str]) -> dict[str, list]:
    """Transpose row tuples into a mapping of column name to values."""
    return {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }


def split_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per key. Input batches must be sorted by the key columns."""

    def iter_key_slices() -> Iterator[tuple[dict, pa.RecordBatch]]:
        for batch in batches:
            encoded_keys = [
                batch[key].dictionary_encode(null_encoding="encode") for key in keys
            ]
            starts = run_starts(*(column.indices.to_numpy() for column in encoded_keys))
            key_values = batch.select(keys).take(starts).to_pylist()
            for key_value, (start, end) in zip(
                key_values, pairwise([*starts, len(batch)])
            ):
                yield key_value, batch.slice(start, end - start)

    for _, group in groupby(iter_key_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small tables into larger record batches to reduce transfer overhead."""
    buffer, buffered_rows = [], 0
    for table in tables:
        if buffered_rows >= _BATCH_ROWS:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, buffered_rows = [], 0
        buffer.append(table)
        buffered_rows += len(table)
    if buffered_rows:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()
