"""State persistence for runs with one model per feed: documents, summaries and id registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topictide.operators.registry import ENTRY_SCHEMA, MEMBER_SCHEMA, Registry
from topictide.sources.commits import (
    commit_tables,
    create_empty_table,
    list_partition_numbers,
)
from topictide.sources.tables import SCHEMAS, read_table

FEED = ("feed",)

_ARRIVAL_SEQ_SCHEMA = "seq bigint"


@dataclass(frozen=True)
class SavedState:
    """A snapshot of the state tables.

    Referential integrity is not guaranteed, and a feed may be missing from any table.

    Attributes:
        documents: (feed, uuid, first_seq, text, vector, cluster_id).
        summaries: (feed, cf_id, n, linear_sum, squared_sum).
        registry: The stored cluster memberships and their update counters.
        taken: The `seq` of every arrival that `resume` has fitted or quarantined, if it has run.
    """

    documents: DataFrame
    summaries: DataFrame
    registry: Registry
    taken: DataFrame | None = None


def list_state_versions(spark: SparkSession, state_dir: str) -> list[int]:
    """List state versions in ascending order. Each is numbered by its processed arrival count."""
    return list_partition_numbers(spark, f"{state_dir}/taken")


def require_no_saved_state(spark: SparkSession, state_dir: str) -> None:
    """Raise if `state_dir` already has state versions, to avoid mixing unrelated runs."""
    if list_state_versions(spark, state_dir):
        raise FileExistsError(f"{state_dir} already holds a state")


def read_state(spark: SparkSession, state_dir: str) -> SavedState:
    """Read the latest state version, falling back to the directory's three `saved_` tables."""
    versions = list_state_versions(spark, state_dir)
    if not versions:
        return SavedState(
            read_table(spark, state_dir, "saved_docs"),
            read_table(spark, state_dir, "saved_features"),
            Registry.from_lists(read_table(spark, state_dir, "saved_registry"), FEED),
        )

    def read_latest(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(
            f"{state_dir}/taken={versions[-1]}/{name}"
        )

    return SavedState(
        read_latest(
            "documents", SCHEMAS["saved_docs"].replace("array<float>", "array<double>")
        ),
        read_latest("summaries", SCHEMAS["saved_features"]),
        Registry(
            FEED,
            read_latest("entries", f"feed string, {ENTRY_SCHEMA}"),
            read_latest("members", f"feed string, {MEMBER_SCHEMA}"),
        ),
        read_latest("taken", _ARRIVAL_SEQ_SCHEMA),
    )


def write_state(state: SavedState, state_dir: str, **reports: DataFrame) -> None:
    """Atomically commit the state and any named `reports` as one version."""
    processed_seqs = state.taken
    if processed_seqs is None:
        processed_seqs = create_empty_table(
            state.documents.sparkSession, _ARRIVAL_SEQ_SCHEMA
        )
    tables = {
        "taken": processed_seqs,
        "documents": state.documents,
        "summaries": state.summaries,
        "entries": state.registry.entries,
        "members": state.registry.members,
    }
    commit_tables({**tables, **reports}, f"{state_dir}/taken={processed_seqs.count()}")
