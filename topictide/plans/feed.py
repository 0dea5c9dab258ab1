"""Queries that deliver and analyze the archived cluster update log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topictide.analytics import emissions, membership
from topictide.operators import tracking
from topictide.plans.inputs import create_scratch_sink, write_and_read_back
from topictide.sources.tables import read_table, stream_table
from topictide.streaming import delivery, monitors


def format_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a heading to each update log row marking it as a new cluster or an update."""
    formatted = tracking.format_updates(_read_update_log(spark, data_dir))
    return formatted.select("cluster_id", "step", "updates", "heading", "documents")


def write_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update log into a table of deduplicated emissions."""
    update_log = stream_table(spark, data_dir, "update_log")
    delivered = delivery.write_updates(
        update_log, create_scratch_sink(spark, "updates")
    ).result()
    return delivered.select(
        "cluster_id",
        "step",
        "feed",
        "emitted_at",
        "updates",
        "n_documents",
        "documents",
    )


def current_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each document's current cluster assignment from the update stream."""
    update_log = stream_table(spark, data_dir, "update_log")
    return delivery.maintain_membership(
        update_log, create_scratch_sink(spark, "membership")
    ).result()


def cluster_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cluster's streamed emissions into bursts with gaps of at most 30 minutes."""
    update_log = stream_table(spark, data_dir, "update_log")
    bursts = monitors.watch_bursts(
        update_log, create_scratch_sink(spark, "bursts")
    ).result()
    return bursts.select(
        "cluster_id",
        "started_at",
        "feed",
        "ended_at",
        "n_emissions",
        "last_step",
        "largest",
    )


def cluster_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster ID's first step, last step and status (live or retired)."""
    return emissions.cluster_lifecycle(_read_update_log(spark, data_dir))


def cluster_revivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emissions that reactivated a retired cluster ID."""
    return emissions.cluster_revivals(_read_update_log(spark, data_dir))


def update_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents added, removed or edited by each full cluster snapshot."""
    return emissions.compute_update_deltas(_read_update_log(spark, data_dir))


def rebuild_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ID registry and counters from the log and write them as a saved registry."""
    entries = emissions.rebuild_registry(_read_update_log(spark, data_dir))
    saved = write_and_read_back(
        entries.withColumn("stored_order", col("place")), "registry"
    )
    return saved.drop("stored_order")


def audit_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, counter gaps and removed cluster members in the update log."""
    return emissions.audit_update_log(_read_update_log(spark, data_dir))


def membership_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster membership history as step intervals."""
    return membership.membership_intervals(_read_update_log(spark, data_dir))


def cluster_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document transitions between cluster IDs, flagging splits and merges."""
    return membership.cluster_lineage(_read_update_log(spark, data_dir))


def cluster_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cluster IDs into families: connected components linked by shared documents."""
    return membership.cluster_families(_read_update_log(spark, data_dir))


def trending_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clusters per day by new document count."""
    return membership.trending_clusters(_read_update_log(spark, data_dir))


def daily_cluster_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day document and cluster counts per feed."""
    return membership.daily_cluster_census(_read_update_log(spark, data_dir))


def _read_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "update_log")
