"""Expire old documents from a saved state while preserving cluster IDs and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from topictide.functions.scalars import descending_sort_key
from topictide.operators.groups import null_safe_join
from topictide.operators.registry import Registry
from topictide.session import stage
from topictide.sources.state import (
    FEED,
    SavedState,
    require_no_saved_state,
    write_state,
)

_REGISTRY_KEYS = [*FEED, "cluster_id"]
# Two independent 64-bit hashes that, with the member count, fingerprint a member set of any size.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def compute_midpoint_cutoff(state: SavedState) -> int:
    """Return the midpoint of the state's `first_seq` range, rounded up, or 0 if it is empty."""
    min_seq, max_seq = state.documents.agg(
        F.min("first_seq"), F.max("first_seq")
    ).first()
    return 0 if min_seq is None else (min_seq + max_seq + 1) // 2


def expire_saved_state(state: SavedState, cutoff: int, target: str) -> DataFrame:
    """Copy the state to a new `target`, dropping documents whose `first_seq` is below `cutoff`.

    Expired documents are also removed from each registry entry, so a surviving cluster still
    contains the entry's member set and inherits its ID. Entries with no remaining members are
    marked `emptied`. Entries with identical remaining members are deduplicated: the ID assigned to
    the most members is `kept`, with ties going to the earliest stored, and the rest are
    `superseded`. Summaries are copied unchanged, and the source state is not modified.

    Returns:
        Every original entry with its `outcome`, remaining `members`, `n_removed` and `updates`.
    """
    require_no_saved_state(state.documents.sparkSession, target)
    documents = state.documents.filter(col("first_seq") >= cutoff)
    old_registry = state.registry
    assignments = documents.select(*FEED, "uuid", col("cluster_id").alias("carried_id"))
    members = stage(old_registry.members.join(assignments, [*FEED, "uuid"]))
    entries = stage(
        _with_expiry_outcome(
            old_registry.entries.withColumnRenamed("size", "old_size"), members
        )
    )

    retained_entries = entries.filter(col("outcome") == "kept").select(
        *old_registry.entries.columns
    )
    retained_members = members.join(
        retained_entries, _REGISTRY_KEYS, "left_semi"
    ).select(*old_registry.members.columns)
    registry = Registry(FEED, retained_entries, retained_members)
    write_state(SavedState(documents, state.summaries, registry, state.taken), target)

    member_lists = members.groupBy(*_REGISTRY_KEYS).agg(
        sort_array(collect_list("uuid")).alias("members")
    )
    return entries.join(member_lists, _REGISTRY_KEYS, "left").select(
        "cluster_id",
        *FEED,
        "outcome",
        coalesce("members", array()).alias("members"),
        (col("old_size") - zeroifnull("size")).alias("n_removed"),
        "updates",
    )


def _with_expiry_outcome(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Add the post-expiry `size` and `outcome` to each registry entry."""
    member_stats = members.groupBy(*_REGISTRY_KEYS).agg(
        count("*").alias("size"),
        count_if(col("carried_id") == col("cluster_id")).alias("n_carrying"),
        *(bit_xor(xxhash64(lit(name), "uuid")).alias(name) for name in _DIGEST_COLUMNS),
    )
    entries_with_stats = entries.join(member_stats, _REGISTRY_KEYS, "left")
    dedup_keys = [*FEED, "size", *_DIGEST_COLUMNS]
    sort_key = struct(descending_sort_key(col("n_carrying")), "stored")
    canonical_ids = entries_with_stats.groupBy(*dedup_keys).agg(
        min_by("cluster_id", sort_key).alias("winner")
    )
    outcome = (
        when(col("size").isNull(), "emptied")
        .when(col("cluster_id") == col("winner"), "kept")
        .otherwise("superseded")
    )
    return null_safe_join(entries_with_stats, canonical_ids, dedup_keys).withColumn(
        "outcome", outcome
    )
