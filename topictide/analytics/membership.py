"""Document-level analytics on the update log: current membership, history and reassignments.

Each log row (feed, cluster_id, step, emitted_at, updates, documents) is a full snapshot of a
cluster's membership. A document belongs to the cluster that lists it at the latest step, with ties
broken by the smallest cluster id. Duplicate rows do not affect any result in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from topictide.functions.scalars import descending_sort_key, utc_day
from topictide.operators.components import with_component
from topictide.operators.groups import null_safe_join, get_top_rows
from topictide.operators.ordered import with_next, with_previous
from topictide.session import materialize

DOCUMENT_KEYS = ("feed", "uuid")


def explode_members(log: DataFrame) -> DataFrame:
    """Explode each log row into one row per document, with its `uuid` and `text`."""
    return log.select("*", explode("documents").alias("listed")).select(
        *log.drop("documents").columns, "listed.uuid", "listed.text"
    )


def _precedence(*extra_cols: str) -> Column:
    """Build a sort key struct whose minimum is the latest step, then the smallest cluster id."""
    return struct(
        descending_sort_key(col("step")).alias("age"), "cluster_id", *extra_cols
    )


def current_membership(log: DataFrame) -> DataFrame:
    """Return each document's latest `cluster_id`, `step` and `text`, and its `first_step`.

    This uses a single aggregation, so it also works on a streaming DataFrame.
    """
    return (
        explode_members(log)
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.min(_precedence("step", "text")).alias("now"),
            F.min("step").alias("first_step"),
        )
        .select(*DOCUMENT_KEYS, "now.cluster_id", "now.step", "first_step", "now.text")
    )


def current_sizes(log: DataFrame) -> DataFrame:
    """Return the current document count, `n_current`, for each non-empty cluster."""
    latest = (
        explode_members(log)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.min(_precedence()).alias("now"))
    )
    return latest.groupBy("now.cluster_id").agg(count("*").alias("n_current"))


def _cluster_entry_events(log: DataFrame) -> DataFrame:
    """Return each step at which a document enters a cluster, with the `from_id` it left, if any."""
    assigned = (
        explode_members(log)
        .groupBy(*DOCUMENT_KEYS, "step")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return (
        with_previous(materialize(assigned), DOCUMENT_KEYS, "step", ["cluster_id"])
        .select(
            *DOCUMENT_KEYS,
            "step",
            "cluster_id",
            col("previous.cluster_id").alias("from_id"),
        )
        .filter(~col("cluster_id").eqNullSafe(col("from_id")))
    )


def membership_intervals(log: DataFrame) -> DataFrame:
    """Return each contiguous membership interval. `to_step` is exclusive, and null if open."""
    intervals = with_next(
        materialize(_cluster_entry_events(log)), DOCUMENT_KEYS, "step", "to_step"
    )
    return intervals.select(
        *DOCUMENT_KEYS, col("step").alias("from_step"), "to_step", "cluster_id"
    )


def cluster_lineage(log: DataFrame) -> DataFrame:
    """Count the documents moved between each cluster pair per step, flagging splits and merges."""
    transitions = (
        _cluster_entry_events(log)
        .filter(col("from_id").isNotNull())
        .groupBy("step", "from_id", col("cluster_id").alias("to_id"), "feed")
        .agg(count("*").alias("n_documents"))
    )

    # The size of each window partition is bounded by the number of documents in one log row.
    def has_multiple_transitions(id_col: str) -> Column:
        return count("*").over(Window.partitionBy("step", id_col)) > 1

    return transitions.withColumns(
        {
            "is_split": has_multiple_transitions("from_id"),
            "is_merge": has_multiple_transitions("to_id"),
        }
    )


def cluster_families(log: DataFrame) -> DataFrame:
    """Group clusters that ever shared a document into families, each keyed by its smallest id."""
    listings = materialize(
        explode_members(log).select(*DOCUMENT_KEYS, "cluster_id").distinct()
    )
    # An edge to the document's smallest cluster id connects its clusters without a pairwise join.
    min_ids = listings.groupBy(*DOCUMENT_KEYS).agg(F.min("cluster_id").alias("other"))
    edges = null_safe_join(listings, min_ids, DOCUMENT_KEYS).withColumnRenamed(
        "cluster_id", "node"
    )
    clusters = edges.groupBy("feed", col("node").alias("cluster_id")).agg(
        count_if(col("node") == col("other")).alias("n_anchored")
    )
    members = materialize(
        with_component(clusters, edges, ["feed"], "cluster_id", "family_id")
    )
    families = members.groupBy("family_id").agg(
        count("*").alias("n_clusters"), F.sum("n_anchored").alias("n_documents")
    )
    return null_safe_join(members, families, ["family_id"]).select(
        "cluster_id", "feed", "family_id", "n_clusters", "n_documents"
    )


def trending_clusters(log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` clusters per UTC day, ranked by their number of first-seen documents."""
    appearance = struct("step", "cluster_id", utc_day(col("emitted_at")).alias("day"))
    new_document_counts = (
        explode_members(log)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.min(appearance).alias("debut"))
        .groupBy("debut.day", "feed", "debut.cluster_id")
        .agg(count("*").alias("n_new"))
    )
    ranked = get_top_rows(
        new_document_counts, ["day"], [desc("n_new"), "cluster_id"], top_n
    )
    return ranked.select("day", "place", "feed", "cluster_id", "n_new")


def daily_cluster_census(log: DataFrame) -> DataFrame:
    """Count each feed's documents and clusters at the end of every UTC day, even without updates.

    Documents are reduced to cluster size deltas, so only clusters are exploded to one row per day.
    """
    dated_log = log.withColumn("day", utc_day(col("emitted_at")))
    last_day = lit(dated_log.agg(F.max("day")).first()[0]).cast("date")
    cluster_window = Window.partitionBy("feed", "cluster_id").orderBy("day")
    size = col("size")
    return (
        _daily_size_changes(dated_log)
        .withColumn("size", F.sum("change").over(cluster_window))
        .withColumn(
            "until", coalesce(date_sub(lead("day").over(cluster_window), 1), last_day)
        )
        .filter(size > 0)
        .select("feed", "size", explode(sequence("day", "until")).alias("day"))
        .groupBy("feed", "day")
        .agg(
            F.sum(size).alias("n_documents"),
            count("*").alias("n_clusters"),
            count_if(size == 1).alias("n_singletons"),
            F.max(size).alias("largest"),
        )
    )


def _daily_size_changes(dated_log: DataFrame) -> DataFrame:
    """Compute each cluster's daily size change. Window partitions hold at most one row per day."""
    document_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("day")
    return (
        explode_members(dated_log)
        .groupBy(*DOCUMENT_KEYS, "day")
        .agg(F.min(_precedence()).alias("best"))
        .withColumn("home", F.min("best").over(document_window)["cluster_id"])
        .withColumn("left", lag("home").over(document_window))
        .filter(~col("home").eqNullSafe(col("left")))
        .unpivot(["feed", "day"], ["home", "left"], "side", "cluster_id")
        .filter(col("cluster_id").isNotNull())
        .groupBy("feed", "cluster_id", "day")
        .agg(F.sum(when(col("side") == "home", 1).otherwise(-1)).alias("change"))
    )
