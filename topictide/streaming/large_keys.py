"""Per-arrival clustering for keys that are too large for a single task.

Arrivals are processed in bounded slices, with all large keys in parallel. State is kept in tables:

    <folder>/arrivals/batch=B/slice=N   the numbered arrivals, written once
    <folder>/slices/slice=N/            the moves and updates of slice N, and the resulting
                                        summaries and registry entries
    <folder>/snapshots/                 snapshots of each document's latest version and label

A slice reads only committed directories, so a retried batch resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit
from pyspark.sql.types import StructType

from topictide.operators.fitting import fit_history
from topictide.operators.groups import null_safe_join, get_latest_rows, stack
from topictide.operators.moves import (
    ENTRY_SCHEMA,
    MOVE_SCHEMA,
    UPDATE_SCHEMA,
    compute_document_moves,
    track_moves,
)
from topictide.operators.ordered import number_rows
from topictide.session import materialize
from topictide.settings import FitRule, Limits
from topictide.sources.commits import (
    append_batch,
    commit_tables,
    create_empty_table,
    list_partition_numbers,
    read_committed,
)
from topictide.sources.tables import SUMMARY_SCHEMA
from topictide.streaming.snapshots import read_latest_before

_SCHEMAS = {
    "arrivals": (
        "step bigint, document bigint, seq bigint, uuid string, text string, "
        "vector array<double>, is_new boolean, batch bigint, slice bigint"
    ),
    "summaries": SUMMARY_SCHEMA,
    "entries": ENTRY_SCHEMA,
    "moves": MOVE_SCHEMA,
    "updates": UPDATE_SCHEMA,
}


class BatchChanges(NamedTuple):
    """The rows that a batch appends to a keyed consumer's updates, moves and documents tables."""

    updates: DataFrame
    moves: DataFrame
    documents: DataFrame


@dataclass(frozen=True)
class LargeKeyStore:
    """Table-backed state for all large keys of one consumer.

    Attributes:
        spark: The Spark session.
        folder: The root directory of the state tables.
        key_schema: The schema of the grouping columns, with one model per key.
        rule: The radius threshold and the tolerance for ties.
    """

    spark: SparkSession
    folder: str
    key_schema: StructType
    rule: FitRule

    def take_batch(self, arrivals: DataFrame, batch_id: int) -> BatchChanges:
        """Cluster a batch of (keys, step, seq, uuid, text, vector) rows and return its changes.

        `step` is null for a new arrival. A key migrating from the state store includes its earlier
        arrivals with their original steps; these rebuild its state but are not emitted again.
        """
        prefix = f"{self.folder}/arrivals/batch={batch_id}/slice"
        if not list_partition_numbers(self.spark, prefix):
            self._land(arrivals, batch_id)
        slice_ids = list_partition_numbers(self.spark, prefix)
        for slice_id in range(self._next_slice(), slice_ids[-1] + 1):
            self._take_slice(slice_id)
        return self._changes(batch_id, slice_ids)

    @property
    def _keys(self) -> list[str]:
        return self.key_schema.names

    def _schema(self, name: str) -> StructType:
        return StructType([*self.key_schema, *StructType.fromDDL(_SCHEMAS[name])])

    def _arrivals(self) -> DataFrame:
        return read_committed(
            self.spark, f"{self.folder}/arrivals", self._schema("arrivals")
        )

    def _table(self, name: str, slice_ids: range | list[int]) -> DataFrame:
        if not slice_ids:
            return create_empty_table(self.spark, self._schema(name))
        paths = [
            f"{self.folder}/slices/slice={slice_id}/{name}" for slice_id in slice_ids
        ]
        return self.spark.read.schema(self._schema(name)).parquet(*paths)

    def _versions(self, slice_ids: range) -> DataFrame:
        arrivals = self._arrivals().filter(
            col("slice").between(slice_ids.start, slice_ids.stop - 1)
        )
        return arrivals.select(*self._keys, "step", "document", "vector")

    def _next_slice(self) -> int:
        return len(list_partition_numbers(self.spark, f"{self.folder}/slices/slice"))

    def _land(self, arrivals: DataFrame, batch_id: int) -> None:
        """Write a batch partitioned by slice, continuing each key's step numbering."""
        keys, existing = self._keys, self._arrivals()
        numbered = number_rows(arrivals, keys, [asc_nulls_last("step"), "seq"], "place")
        last_steps = existing.groupBy(*keys).agg(F.max("step").alias("end"))
        slice_offset = floor((col("place") - 1) / Limits.of(self.spark).tile_rows)
        sliced = materialize(
            null_safe_join(numbered, last_steps, keys, "left").select(
                *arrivals.drop("step").columns,
                col("step").isNull().alias("is_new"),
                (coalesce("end", lit(0)) + col("place")).alias("step"),
                (slice_offset + self._next_slice()).alias("slice"),
            )
        )
        first_steps = (
            stack(existing, sliced)
            .groupBy(*keys, "uuid")
            .agg(F.min("step").alias("document"))
        )
        with_document_ids = null_safe_join(sliced, first_steps, [*keys, "uuid"])
        append_batch(with_document_ids, f"{self.folder}/arrivals", batch_id, ["slice"])

    def _take_slice(self, slice_id: int) -> None:
        """Fit one slice, reassign documents, track clusters and commit the four tables together."""
        keys, prior_slices = self._keys, range(slice_id)
        new_versions = self._versions(range(slice_id, slice_id + 1))
        prior_summaries = self._table("summaries", prior_slices[-1:])
        history = materialize(
            fit_history(
                new_versions.withColumn("seq", new_versions["step"]),
                keys,
                self.rule,
                prior_summaries,
            )
        )

        log_readers = {
            "versions": self._versions,
            "labels": partial(self._table, "moves"),
        }
        prior_versions, labels = (
            read_latest_before(
                slice_id,
                read_log,
                [*keys, "document"],
                f"{self.folder}/snapshots/{name}",
            )
            for name, read_log in log_readers.items()
        )
        affected_versions = stack(
            null_safe_join(
                prior_versions, new_versions.select(*keys).distinct(), keys, "left_semi"
            ),
            new_versions,
        )
        moves = materialize(
            compute_document_moves(
                materialize(affected_versions), history, keys, self.rule.tie
            )
        )
        updates, entries = track_moves(
            moves,
            self._table("moves", prior_slices),
            labels,
            self._table("entries", prior_slices[-1:]),
            keys,
        )
        summaries = get_latest_rows(history, [*keys, "cf_id"], "n").drop("step")
        tables = {
            "summaries": summaries,
            "entries": entries,
            "moves": moves,
            "updates": updates,
        }
        commit_tables(tables, f"{self.folder}/slices/slice={slice_id}")

    def _changes(self, batch_id: int, slice_ids: list[int]) -> BatchChanges:
        """Return the batch's changes, with step references resolved to `seq` and `uuid` values."""
        keys = self._keys
        arrival_keys = [*self._keys, "step"]
        arrivals = self._arrivals()
        new_arrivals = arrivals.filter(col("is_new") & (col("batch") == batch_id))

        def look_up_by_step(
            df: DataFrame, step_col: str, value_col: str, output_col: str
        ) -> DataFrame:
            lookup_df = arrivals.select(
                *keys, col("step").alias(step_col), col(value_col).alias(output_col)
            )
            return null_safe_join(df, lookup_df, [*keys, step_col])

        updates = null_safe_join(
            self._table("updates", slice_ids),
            new_arrivals.select(*arrival_keys, "seq"),
            arrival_keys,
        )
        updates = look_up_by_step(updates, "born_step", "seq", "born_seq")
        moves = null_safe_join(
            self._table("moves", slice_ids),
            new_arrivals.select(*arrival_keys),
            arrival_keys,
        )
        return BatchChanges(
            look_up_by_step(updates, "first", "uuid", "first_uuid").drop("first"),
            look_up_by_step(moves, "document", "uuid", "uuid").drop("document"),
            new_arrivals.select(*arrival_keys, "seq", "uuid", "text"),
        )
