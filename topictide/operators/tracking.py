"""Map a model's arbitrary labels to stable cluster ids for one step, using joins and aggregations.

A cluster inherits the id of the registry entry with exactly the same members, falling back to the
earliest-stored entry whose members are a subset of its own, and then to a new id. Current clusters
are disjoint, so an entry matches at most one of them and all can be matched at once without
conflicts.

`labels` is a table (keys, uuid, first_seq, label, previous_id) with one row per document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from topictide.functions.scalars import descending_sort_key, hashed_id, update_heading
from topictide.operators.groups import null_safe_join
from topictide.operators.registry import Registry, stored_at
from topictide.session import stage

# Generates an id from the key columns, step and cluster label, which together are unique.
IdFactory = Callable[..., Column]


def with_previous_ids(
    labels: DataFrame, assignments: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Add `previous_id`: the document's `cluster_id` in the previous step's assignments, if any."""
    if assignments is None:
        return labels.withColumn("previous_id", lit(None))
    previous = assignments.select(*keys, "uuid", col("cluster_id").alias("previous_id"))
    return null_safe_join(labels, previous, [*keys, "uuid"], "left")


def collect_cluster_members(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each cluster's sorted `members` for export. Tracking does not need these lists."""
    return labels.groupBy(*keys, "label").agg(
        sort_array(collect_list("uuid")).alias("members"),
        count("*").alias("n_documents"),
        F.min("first_seq").alias("first_seq"),
    )


def match_previous_clusters(labels: DataFrame, registry: Registry) -> DataFrame:
    """Compare each current cluster with the registry and with its members' previous ids.

    Returns:
        One row per key and `label`, with `n_documents` and `first_seq`; `match_kind` (`equal`,
        `subset` or `none`) and `n_candidates`; the best match as `inherited_id`, `stored` and
        `updates`; and `n_new` and `n_moved`, counting members with no previous id or a different
        one.
    """
    entry = struct("stored", "cluster_id", "updates", "size", "n_carried")
    is_subset = col("n_listed") == col("size")
    size_sort_key = struct(descending_sort_key(col("size")), entry.alias("entry"))
    overlaps = _count_overlaps(labels, registry)
    clusters = (
        null_safe_join(
            overlaps, registry.entries, [*registry.keys, "cluster_id"], "left"
        )
        .groupBy(*registry.keys, "label")
        .agg(
            F.sum("n_carried").alias("n_documents"),
            F.min("first_seq").alias("first_seq"),
            F.sum(col("n_carried") * col("cluster_id").isNull().cast("int")).alias(
                "n_new"
            ),
            count_if(is_subset).alias("n_candidates"),
            F.min(when(is_subset, entry)).alias("earliest"),
            F.min(when(is_subset, size_sort_key))["entry"].alias("largest"),
        )
    )

    # A subset of the same size as the cluster is an exact match.
    is_equal = col("largest.size") == col("n_documents")
    best_match = when(is_equal, col("largest")).otherwise(col("earliest"))
    match_kind = (
        when(is_equal, "equal")
        .when(col("n_candidates") > 0, "subset")
        .otherwise("none")
    )
    n_retained = coalesce(best_match["n_carried"], lit(0))
    return clusters.withColumns(
        {
            "match_kind": match_kind,
            "inherited_id": best_match["cluster_id"],
            "stored": best_match["stored"],
            "updates": coalesce(best_match["updates"], lit(0)),
            "n_moved": col("n_documents") - col("n_new") - n_retained,
        }
    ).drop("earliest", "largest")


def _count_overlaps(labels: DataFrame, registry: Registry) -> DataFrame:
    """Count the documents shared by each label and cluster id.

    `n_listed` counts those registered under the id, and `n_carried` those with it as `previous_id`.
    This reduces the subset check to an equi-join and a count: an entry is a subset of a cluster if
    `n_listed` equals the entry's size.
    """
    document_keys = [*registry.keys, "uuid"]
    group_keys = [*registry.keys, "label", "cluster_id"]
    registered = null_safe_join(
        registry.members, labels.select(*document_keys, "label"), document_keys
    ).select(*group_keys)
    previous = labels.withColumnRenamed("previous_id", "cluster_id").select(
        *group_keys, "first_seq"
    )
    return (
        previous.unionByName(registered, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count_if(col("first_seq").isNull()).alias("n_listed"),
            count("first_seq").alias("n_carried"),
            F.min("first_seq").alias("first_seq"),
        )
    )


def count_updates(matches: DataFrame) -> DataFrame:
    """Flag clusters with new or moved members as `emitted` and increment their `updates`."""
    flagged = matches.withColumn("emitted", col("n_new") + col("n_moved") > 0)
    return flagged.withColumn("updates", col("updates") + col("emitted").cast("bigint"))


def get_changed_clusters(matches: DataFrame) -> DataFrame:
    """Return the clusters to emit, with their update counters incremented."""
    return count_updates(matches).filter("emitted")


def stabilize_cluster_ids(
    matches: DataFrame, keys: Sequence[str], step: Column, new_id: IdFactory = hashed_id
) -> DataFrame:
    """Add an inherited or new `cluster_id`, and set `stored` to this `step` if members changed."""
    current_stored = stored_at(step, col("first_seq"), col("label"))
    generated_id = new_id(*map(col, keys), step, col("label"))
    return matches.withColumns(
        {
            "cluster_id": coalesce("inherited_id", generated_id),
            "stored": when(col("match_kind") == "equal", col("stored")).otherwise(
                current_stored
            ),
        }
    )


@dataclass(frozen=True)
class TrackedStep:
    """The result of `track_step`.

    Attributes:
        labels: The step's documents.
        before: The registry at the start of the step.
        clusters: The matches, with `cluster_id`, `emitted` and the incremented `updates`.
    """

    labels: DataFrame
    before: Registry
    clusters: DataFrame

    def assignments(self, *extra_cols: str) -> DataFrame:
        """Return each document with the `cluster_id` and any `extra_cols` of its cluster."""
        cluster_keys = [*self.before.keys, "label"]
        cluster_ids = self.clusters.select(*cluster_keys, "cluster_id", *extra_cols)
        return null_safe_join(
            self.labels.drop("previous_id"), cluster_ids, cluster_keys
        )

    def announced(self) -> DataFrame:
        """Return a row per member of each changed cluster, with its counter, size and heading."""
        members = self.assignments("emitted", "updates", "n_documents").filter(
            "emitted"
        )
        return format_updates(members.drop("emitted"))

    def counters(self) -> DataFrame:
        """Return each id's `updates` counter and its `remembered`, `live` and `emitted` flags."""
        entry_keys = [*self.before.keys, "cluster_id"]
        previous = self.before.entries.select(
            *entry_keys, "updates", lit(True).alias("remembered")
        )
        current = self.clusters.select(
            *entry_keys, "updates", "emitted", lit(True).alias("live")
        )
        flags = [
            (count_if(name) > 0).alias(name)
            for name in ("remembered", "live", "emitted")
        ]
        combined = previous.unionByName(current, allowMissingColumns=True)
        return combined.groupBy(*entry_keys).agg(
            *flags, F.max("updates").alias("updates")
        )

    def merged_registry(self) -> Registry:
        """Return the registry with this step's clusters upserted.

        Inactive entries are retained so that their ids can be reactivated.
        """
        keys = self.before.keys
        entries = self.before.entries
        members = self.before.members
        active = self.clusters.withColumnRenamed("n_documents", "size").select(
            *entries.columns
        )
        entry_keys = [*keys, "cluster_id"]
        inactive = null_safe_join(
            entries, active.select(*entry_keys), entry_keys, "left_anti"
        )
        # Only a superset can inherit an id, so members never need to be deleted.
        merged_members = members.unionByName(
            self.assignments().select(*members.columns)
        ).distinct()
        return Registry(keys, inactive.unionByName(active), merged_members)


def track_step(
    labels: DataFrame,
    registry: Registry,
    step: int | None = None,
    new_id: IdFactory = hashed_id,
) -> TrackedStep:
    """Match one step's clusters to the registry, count updates and assign stable ids.

    Args:
        labels: The step's documents. They are read several times.
        registry: The member sets stored by earlier steps.
        step: A number greater than all earlier steps. Defaults to `registry.next_step()`.
        new_id: The factory for new ids. It must be deterministic, since tasks can be retried.
    """
    step_col = lit(registry.next_step() if step is None else step)
    matches = count_updates(match_previous_clusters(labels, registry))
    clusters = stabilize_cluster_ids(matches, registry.keys, step_col, new_id)
    return TrackedStep(labels, registry, stage(clusters))


def collect_cluster_documents(
    clusters: DataFrame, labels: DataFrame, texts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `documents` to clusters: all members as (uuid, text), in order of first arrival.

    Each list must fit in a single row. Use `TrackedStep.announced` for one row per member.
    """
    cluster_keys = [*keys, "label"]
    document_keys = [*keys, "uuid"]
    positions = labels.select(*cluster_keys, "uuid", col("first_seq").alias("at"))
    members = null_safe_join(positions, clusters, cluster_keys)
    with_texts = null_safe_join(
        members, texts.select(*document_keys, "text"), document_keys, "left"
    )
    document_list = collect_list(struct("at", struct("uuid", "text").alias("document")))
    return with_texts.groupBy(*clusters.columns).agg(
        sort_array(document_list)["document"].alias("documents")
    )


def format_updates(updates: DataFrame) -> DataFrame:
    """Add a display `heading` indicating whether a row is a new cluster or an update."""
    return updates.withColumn(
        "heading", update_heading(col("cluster_id"), col("updates"))
    )
