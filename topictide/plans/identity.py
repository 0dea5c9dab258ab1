"""Queries that map model labels to stable cluster IDs and audit the saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from topictide.analytics import audits, quality
from topictide.operators import tracking
from topictide.operators.history import track_history
from topictide.operators.registry import Registry
from topictide.plans.inputs import write_and_read_back
from topictide.sources.state import FEED
from topictide.sources.tables import read_table


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted member IDs of each current cluster."""
    members = tracking.collect_cluster_members(_read_labels(spark, data_dir), FEED)
    return members.withColumnRenamed("label", "model_label")


def match_previous_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each current cluster to a registry entry with the same members or a subset of them."""
    matches = tracking.match_previous_clusters(
        _read_labels(spark, data_dir), _read_registry(spark, data_dir)
    )
    renamed = matches.withColumnsRenamed(
        {"label": "model_label", "inherited_id": "cluster_id"}
    )
    return renamed.select(
        "feed", "model_label", "match_kind", "cluster_id", "n_candidates"
    )


def stabilize_cluster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document's model label to a stable cluster ID."""
    tracked = tracking.track_step(
        _read_labels(spark, data_dir), _read_registry(spark, data_dir)
    )
    assignments = tracked.assignments("inherited_id").select(
        "feed", "uuid", col("label").alias("model_label"), "cluster_id", "inherited_id"
    )
    return write_and_read_back(assignments, "assignments")


def merge_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current clusters into the ordered registry and report each entry's outcome."""
    tracked = tracking.track_step(
        _read_labels(spark, data_dir), _read_registry(spark, data_dir)
    )
    merged = write_and_read_back(tracked.merged_registry().to_lists(), "registry")
    kind = col("match_kind")
    outcome = (
        when(kind == "none", "added").when(kind == "subset", "grown").otherwise("kept")
    )
    matches = tracked.clusters.select("feed", "cluster_id", "match_kind")
    return merged.join(matches, ["feed", "cluster_id"], "left").select(
        "feed",
        "place",
        "cluster_id",
        when(outcome != "added", col("cluster_id")).alias("inherited_id"),
        outcome.alias("outcome"),
        "members",
    )


def changed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current clusters that have new or reassigned members."""
    changed = _load_changed_clusters(spark, data_dir).withColumnRenamed(
        "label", "model_label"
    )
    return changed.select(
        "feed", "model_label", "inherited_id", "n_documents", "n_new", "n_moved"
    )


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emission count and live flag of each previously registered ID after one step."""
    registry = _read_registry(spark, data_dir)
    tracked = tracking.track_step(
        _read_labels(spark, data_dir, compared=True), registry
    )
    counters = write_and_read_back(tracked.counters(), "counters")
    return counters.filter("remembered").select(
        "cluster_id", "feed", "live", "emitted", "updates"
    )


def collect_cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an update record for each changed cluster, including all its documents."""
    records = tracking.collect_cluster_documents(
        _load_changed_clusters(spark, data_dir).select(
            "feed", "label", "inherited_id", "updates"
        ),
        _read_labels(spark, data_dir),
        read_table(spark, data_dir, "saved_docs"),
        FEED,
    )
    return records.withColumnRenamed("label", "model_label")


def track_cluster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stable identities and update counters for each cluster in the raw label history."""
    label = col("label").alias("model_label")
    return track_history(_read_label_history(spark, data_dir), FEED).select(
        "feed",
        "step",
        label,
        "born_step",
        "born_label",
        "n_documents",
        "emitted",
        "updates",
    )


def step_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure clustering agreement between consecutive steps on the documents they share."""
    return quality.step_agreement(_read_label_history(spark, data_dir))


def audit_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies in the saved state."""
    return audits.audit_saved_state(*_read_saved_tables(spark, data_dir))


def state_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report saved state size per feed, including counts of unreferenced registry entries."""
    return audits.state_footprint(*_read_saved_tables(spark, data_dir))


def _read_labels(
    spark: SparkSession, data_dir: str, *, compared: bool = False
) -> DataFrame:
    """Read the current labels, taking previous cluster IDs from `saved_docs` if `compared`."""
    labels = read_table(spark, data_dir, "model_labels").withColumnRenamed(
        "model_label", "label"
    )
    previous_docs = read_table(spark, data_dir, "saved_docs") if compared else None
    return tracking.with_previous_ids(labels, previous_docs, FEED)


def _read_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry.from_lists(read_table(spark, data_dir, "saved_registry"), FEED)


def _load_changed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = _read_labels(spark, data_dir, compared=True)
    registry = _read_registry(spark, data_dir)
    return tracking.get_changed_clusters(
        tracking.match_previous_clusters(labels, registry)
    )


def _read_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_history").withColumnRenamed(
        "model_label", "label"
    )


def _read_saved_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("saved_docs", "saved_features", "saved_registry")
    return [read_table(spark, data_dir, name) for name in table_names]
