"""Reassign documents and track cluster ids after every arrival, for keys of any size.

Both operators process one bounded slice of arrivals. State that grows with a key (its documents
and id registry) is salted into blocks, and the slice is replicated to each block. `step` numbers
the arrivals from 1, and `document` is the step of a document's first arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from topictide.kernels.arrow import to_columns, to_matrix, to_tuples
from topictide.kernels.regroup import VersionedMeans, find_moves
from topictide.kernels.tracker import (
    ENTRY_FIELDS,
    Entry,
    IdTracker,
    Update,
    entry_values,
)
from topictide.operators.groups import (
    SaltedBlocks,
    Columns,
    apply_to_groups,
    null_safe_join,
    stack,
)
from topictide.operators.nearest import assign_clusters, compute_centroids
from topictide.session import materialize

_MOVE_COLUMNS = ("step", "document", "label")

MOVE_SCHEMA = ", ".join(f"{name} bigint" for name in _MOVE_COLUMNS)
UPDATE_SCHEMA = ", ".join(f"{name} bigint" for name in Update._fields)
ENTRY_SCHEMA = ", ".join(
    f"{name} {'decimal(38,0)' if name == 'label_squares' else 'bigint'}"
    for name in ENTRY_FIELDS
)


def compute_document_moves(
    arrivals: DataFrame, trace: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Compute the cluster reassignments (keys, step, document, label) caused by a slice.

    Args:
        arrivals: The slice plus each document's previous version (keys, step, document, vector).
        trace: The `fit_history` output for the slice, with the prior model at step 0.
        keys: The columns that identify a model.
        tolerance: The tolerance within which distances are considered equal.
    """
    summary_key = [*keys, "cf_id"]
    blocks = SaltedBlocks(arrivals, keys)
    documents = blocks.deal(arrivals, "document")
    centroids = compute_centroids(trace, *keys, "step", "n")
    changed_ids = trace.filter(col("step") > 0).select(*summary_key).distinct()
    changed = null_safe_join(centroids, changed_ids, summary_key, "left_semi")
    unchanged = materialize(
        null_safe_join(centroids, changed_ids, summary_key, "left_anti")
    )

    # Of the centroids unchanged by the slice, only the nearest can affect a document's assignment.
    nearest = assign_clusters(
        documents, unchanged.drop("step", "n"), ["step"], keys, tolerance
    )
    nearest_unchanged = null_safe_join(
        nearest.select(*summary_key, "block").distinct(), unchanged, summary_key
    )
    candidates = stack(blocks.copy(changed), nearest_unchanged).withColumnRenamed(
        "centroid", "vector"
    )

    def find_block_moves(block: pa.Table) -> Columns:
        doc_versions = _versions(block, "document")
        centroid_versions = _versions(block, "cf_id")
        prior_step = centroid_versions.since[centroid_versions.since > 0].min() - 1
        return dict(
            zip(
                _MOVE_COLUMNS,
                find_moves(doc_versions, centroid_versions, prior_step, tolerance).T,
            )
        )

    combined = stack(documents.withColumn("n", lit(1)), candidates)
    return apply_to_groups(
        combined, [*keys, "block"], find_block_moves, MOVE_SCHEMA
    ).drop("block")


def _versions(block: pa.Table, id_column: str) -> VersionedMeans:
    rows = block.filter(block[id_column].is_valid())
    arrays = [rows[column].to_numpy() for column in (id_column, "step", "n")]
    return VersionedMeans.of(*arrays, to_matrix(rows["vector"]))


def track_moves(
    moves: DataFrame,
    past_moves: DataFrame,
    labels: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign stable ids to the clusters changed by a slice's `moves`.

    Whether a cluster contains a stored member set is independent of id assignment, so blocks of
    entries are checked in parallel. The per-key task then receives only the entries that could be
    inherited, the `past_moves` of documents that move again, and per-cluster counts of the other
    documents. The counts come from `labels`, which holds each document's last move before the slice.

    Returns:
        The updates, and the state of all entries after the slice.
    """
    document_key = [*keys, "document"]
    cluster_key = [*keys, "label"]
    moved_ids = moves.select(*document_key).distinct()
    history = past_moves.withColumn("kind", lit("past"))
    trajectories = stack(
        null_safe_join(history, moved_ids, document_key, "left_semi"),
        moves.withColumn("kind", lit("move")),
    )
    trajectories = materialize(trajectories.withColumn("weight", lit(1)))
    unmoved_counts = (
        null_safe_join(labels, moved_ids, document_key, "left_anti")
        .groupBy(*cluster_key)
        .agg(F.min("document").alias("document"), count("*").alias("weight"))
        .withColumns({"step": lit(0), "kind": lit("past")})
    )
    relevant_counts = null_safe_join(
        unmoved_counts,
        trajectories.select(*cluster_key).distinct(),
        cluster_key,
        "left_semi",
    )

    blocks = SaltedBlocks(entries, keys)
    salted_entries = blocks.deal(entries.withColumn("kind", lit("entry")), "born_step")
    block_input = stack(salted_entries, blocks.copy(trajectories))
    schema = f"{ENTRY_SCHEMA}, kind string"
    classified = materialize(
        apply_to_groups(
            block_input, [*keys, "block"], _split_inheritable_entries, schema, ["step"]
        )
    )

    tracker_input = stack(
        classified.filter(col("kind") == "entry").drop("block"),
        trajectories,
        relevant_counts,
    )
    schema = f"update struct<{UPDATE_SCHEMA}>, entry struct<{ENTRY_SCHEMA}>"
    tracked = materialize(
        apply_to_groups(tracker_input, keys, _run_tracker, schema, ["step"])
    )
    updates, updated_entries = (
        tracked.filter(col(name).isNotNull()).select(*keys, f"{name}.*")
        for name in ("update", "entry")
    )
    return updates, stack(
        updated_entries, classified.filter(col("kind") == "idle").drop("block", "kind")
    )


def _split_inheritable_entries(block: pa.Table) -> Columns:
    """Return inheritable entries unchanged, and the rest updated and tagged as `idle`."""
    tracker, moves = _load_tracker(block)
    original_values = [entry_values(entry) for entry in tracker.entries]
    candidates = tracker.rehearse(moves)
    rows = [
        (*values, "entry") if entry in candidates else (*entry_values(entry), "idle")
        for entry, values in zip(tracker.entries, original_values)
    ]
    return to_columns(rows, [*ENTRY_FIELDS, "kind"])


def _run_tracker(table: pa.Table) -> Columns:
    tracker, moves = _load_tracker(table)
    updates = list(tracker.advance(moves))
    entries = [entry_values(entry) for entry in tracker.entries]
    return {
        "update": updates + [None] * len(entries),
        "entry": [None] * len(updates) + entries,
    }


def _load_tracker(table: pa.Table) -> tuple[IdTracker, list[tuple]]:
    def get_rows(kind: str, columns: Sequence[str]) -> list[tuple]:
        return to_tuples(table.filter(pc.equal(table["kind"], kind)), columns)

    entries = [Entry(*map(int, row)) for row in get_rows("entry", ENTRY_FIELDS)]
    return IdTracker(entries, get_rows("past", [*_MOVE_COLUMNS, "weight"])), get_rows(
        "move", _MOVE_COLUMNS
    )
