"""Cluster-level analytics on the update log: changes per emission and cluster lifecycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    first,
    inline,
    lit,
    map_from_entries,
    map_zip_with,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from topictide.analytics.membership import DOCUMENT_KEYS, current_sizes, explode_members
from topictide.operators.groups import null_safe_join, stack
from topictide.operators.ordered import (
    number_rows,
    sum_before,
    with_next,
    with_previous,
)
from topictide.session import materialize, stage

CLUSTER_KEYS = ("feed", "cluster_id")

_GAP_END, _LISTING, _GAP_START = range(3)


def deduplicate_emissions(log: DataFrame) -> DataFrame:
    """Return one row per cluster and step, with its `updates`, `uuids` and number of `copies`."""
    return materialize(
        log.groupBy(*CLUSTER_KEYS, "step").agg(
            first("updates").alias("updates"),
            first("documents.uuid").alias("uuids"),
            count("*").alias("copies"),
        )
    )


def compute_update_deltas(log: DataFrame) -> DataFrame:
    """Return the documents `added`, `removed` or `edited` since a cluster's previous emission."""

    def classify_change(_: Column, old: Column, new: Column) -> Column:
        kind = when(old.isNull(), "added").when(new.isNull(), "removed")
        return struct(kind.when(old != new, "edited").alias("kind"), new.alias("text"))

    emissions = log.select("cluster_id", "step", "documents").dropDuplicates(
        ["cluster_id", "step"]
    )
    previous_texts = map_from_entries(coalesce("previous.documents", array()))
    changes = map_zip_with(
        previous_texts, map_from_entries("documents"), classify_change
    )
    return (
        with_previous(emissions, ["cluster_id"], "step", ["documents"])
        .select("cluster_id", "step", explode(changes).alias("uuid", "change"))
        .filter(col("change.kind").isNotNull())
        .select("cluster_id", "step", "uuid", "change.*")
    )


def audit_update_log(log: DataFrame) -> DataFrame:
    """Return one row per invariant violation, with its `amount`.

    `repeated` counts an emission's duplicates, `counter` is the deviation of `updates` from its
    previous value plus one, and `shrunk` counts the members removed from a cluster.
    """
    checks = {
        "repeated": col("copies") - 1,
        "counter": col("updates") - coalesce("previous.updates", lit(0)) - 1,
        "shrunk": array_size(array_except("previous.uuids", "uuids")),
    }
    return (
        with_previous(
            deduplicate_emissions(log), ["cluster_id"], "step", ["updates", "uuids"]
        )
        .withColumns(checks)
        .unpivot([*CLUSTER_KEYS, "step"], list(checks), "problem", "amount")
        .filter(col("amount") != 0)
        .select("cluster_id", "step", "problem", "feed", "amount")
    )


def cluster_lifecycle(log: DataFrame) -> DataFrame:
    """Mark each cluster as live, or retired if any of its last members later appears elsewhere."""
    emissions = deduplicate_emissions(log)
    clusters = emissions.groupBy(*CLUSTER_KEYS).agg(
        F.min("step").alias("born_step"),
        F.max("step").alias("last_step"),
        count("*").alias("n_emissions"),
        max_by("uuids", "step").alias("uuids"),
    )
    listings = emissions.select(
        "feed", "step", explode("uuids").alias("uuid")
    ).distinct()
    last_members = clusters.select(
        *CLUSTER_KEYS, col("last_step").alias("step"), explode("uuids").alias("uuid")
    )
    retirements = (
        null_safe_join(
            last_members,
            with_next(listings, DOCUMENT_KEYS, "step", "next_step"),
            [*DOCUMENT_KEYS, "step"],
        )
        .groupBy("cluster_id")
        .agg(F.min("next_step").alias("retired_step"))
    )
    return (
        clusters.join(retirements, "cluster_id", "left")
        .join(current_sizes(log), "cluster_id", "left")
        .select(
            "cluster_id",
            "feed",
            "born_step",
            "last_step",
            "n_emissions",
            size("uuids").cast("bigint").alias("last_size"),
            coalesce("n_current", lit(0)).alias("n_current"),
            "retired_step",
            when(col("retired_step").isNull(), "live")
            .otherwise("retired")
            .alias("status"),
        )
    )


def cluster_revivals(log: DataFrame) -> DataFrame:
    """Find emissions of a cluster whose members appeared in other clusters since `previous_step`.

    A gap is the interval between consecutive emissions of a cluster. A range join would pair all
    of a document's gaps with all of its listings. To avoid that, only listings that start a run
    are kept. They are numbered in one pass with the document's gap boundaries, which gives each
    gap the exact range of listing numbers to equi-join on.
    """
    emissions = deduplicate_emissions(log)
    boundaries = [
        struct(col(step_col).alias("at"), lit(role).alias("role"))
        for step_col, role in (("next_step", _GAP_END), ("step", _GAP_START))
    ]
    gaps = (
        with_next(emissions, ["cluster_id"], "step", "next_step")
        .filter(col("next_step").isNotNull())
        .select(*CLUSTER_KEYS, "step", "next_step", explode("uuids").alias("uuid"))
        .select("*", inline(array(*boundaries)))
    )
    events = stage(
        stack(gaps, find_run_starts(emissions).withColumn("role", lit(_LISTING)))
    )
    is_listing = col("role") == _LISTING
    order_by = ["at", "role", "cluster_id"]
    numbered = materialize(
        sum_before(events, DOCUMENT_KEYS, order_by, is_listing.cast("int"), "number")
    )

    numbers_in_gap = explode(sequence("lowest", col("highest") - 1)).alias("number")
    gap_listings = (
        numbered.filter(~is_listing)
        .groupBy(*CLUSTER_KEYS, "step", "next_step", "uuid")
        .agg(F.min("number").alias("lowest"), F.max("number").alias("highest"))
        .filter(col("lowest") < col("highest"))
        .select("*", numbers_in_gap)
    )
    run_starts = numbered.filter(is_listing).select(
        *DOCUMENT_KEYS, "number", "at", col("cluster_id").alias("interim")
    )
    return (
        gap_listings.join(run_starts, [*DOCUMENT_KEYS, "number"])
        .groupBy("cluster_id", "next_step", "feed", col("step").alias("previous_step"))
        .agg(
            F.min("at").alias("retired_step"),
            count_distinct("interim").alias("n_interim_ids"),
        )
        .withColumnRenamed("next_step", "step")
    )


def find_run_starts(emissions: DataFrame) -> DataFrame:
    """Return the listings (feed, uuid, cluster_id, at) that start a membership run.

    A listing is dropped if only that same cluster listed the document at its previous step.
    """
    document_steps = stage(
        emissions.select(
            *CLUSTER_KEYS, col("step").alias("at"), explode("uuids").alias("uuid")
        )
        .groupBy(*DOCUMENT_KEYS, "at")
        .agg(collect_list("cluster_id").alias("listers"))
    )
    return (
        with_previous(document_steps, DOCUMENT_KEYS, "at", ["listers"])
        .withColumn("cluster_id", explode("listers"))
        .filter(~array("cluster_id").eqNullSafe(col("previous.listers")))
        .select(*DOCUMENT_KEYS, "cluster_id", "at")
    )


def rebuild_registry(log: DataFrame) -> DataFrame:
    """Rebuild each cluster's `members`, update counter and `place` in its feed's registry.

    Entries are ordered by `stored_step`, the last step at which their member set changed. Ties
    are broken by the earliest step at which any member appeared.
    """
    emissions = (
        deduplicate_emissions(log)
        .withColumn("members", sort_array("uuids"))
        .drop("uuids")
    )
    members_changed = ~col("members").eqNullSafe(col("previous.members"))
    entries = materialize(
        with_previous(emissions, ["cluster_id"], "step", ["members"])
        .groupBy(*CLUSTER_KEYS)
        .agg(
            F.max(when(members_changed, col("step"))).alias("stored_step"),
            F.max("updates").alias("updates"),
            max_by("members", "step").alias("members"),
        )
    )
    first_seen = (
        explode_members(log).groupBy(*DOCUMENT_KEYS).agg(F.min("step").alias("debut"))
    )
    sort_keys = materialize(
        entries.select(*CLUSTER_KEYS, "stored_step", explode("members").alias("uuid"))
        .join(first_seen, list(DOCUMENT_KEYS))
        .groupBy(*CLUSTER_KEYS, "stored_step")
        .agg(F.min("debut").alias("debut"))
    )
    ranked = number_rows(
        sort_keys, ["feed"], ["stored_step", "debut", "cluster_id"], "place"
    )
    return entries.join(ranked.select("cluster_id", "place"), "cluster_id").select(
        "cluster_id", "feed", "place", "stored_step", "updates", "members"
    )
