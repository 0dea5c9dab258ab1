"""Assign stable cluster ids over many steps, across growth, splits, merges and reappearances.

The member set stored for an id is always an earlier cluster, so a single aggregation over the
documents finds the later clusters that contain each cluster. Only the choice among those matches
depends on previous steps, and it runs on one row per cluster, regardless of the document count.

A history is a table (keys, step, uuid, first_seq, label).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    struct,
    when,
)

from topictide.kernels.arrow import to_columns, to_records
from topictide.kernels.tracker import Entry, best_match
from topictide.operators.groups import (
    Columns,
    apply_to_groups,
    null_safe_join,
    get_latest_rows,
    route_by_size,
    stack,
)
from topictide.operators.ordered import number_rows
from topictide.session import materialize, new_scratch_path, stage
from topictide.sources.commits import append_batch, read_batches

BIRTH_COLUMNS = ("born_step", "born_label")

# The aggregation replicates each row once per later step, so steps are processed in chunks.
STEPS_AT_ONCE = 16

_STORED_COLUMNS = ("stored_step", "first", "stored_label")
_IDENTITY_COLUMNS = (*BIRTH_COLUMNS, *_STORED_COLUMNS, "updates")
_BIGINT_COLUMNS = ("step", "label", "n_documents", *_IDENTITY_COLUMNS)

TRACKED_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _BIGINT_COLUMNS), "emitted boolean"]
)


def track_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run `track_steps` over a full history of any length, in chunks if needed."""
    spark = history.sparkSession
    steps = history.select(*keys, "step").distinct()
    max_steps = steps.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if max_steps <= STEPS_AT_ONCE:
        return track_steps(history, keys)

    step_ranks = number_rows(steps, keys, ["step"], "turn")
    chunks = step_ranks.withColumn("portion", floor((col("turn") - 1) / STEPS_AT_ONCE))
    queue = stage(null_safe_join(history, chunks, [*keys, "step"]), ["portion"])
    path = new_scratch_path(spark, "tracked-portions")
    known = None
    known_members = queue.limit(0)
    for chunk_id in range(math.ceil(max_steps / STEPS_AT_ONCE)):
        rows = stack(known_members, queue.filter(col("portion") == chunk_id))
        tracked = track_steps(rows, keys, known)
        append_batch(tracked, path, chunk_id)
        processed = read_batches(spark, path, tracked.schema).drop("batch")
        known = stage(get_last_appearances(processed, keys))
        known_members = stage(
            null_safe_join(rows, known, [*keys, "step", "label"], "left_semi")
        )
    return processed


def track_steps(
    history: DataFrame, keys: Sequence[str], known: DataFrame | None = None
) -> DataFrame:
    """Assign stable ids to the clusters of up to `STEPS_AT_ONCE` new steps per key.

    Args:
        history: The new steps, plus the members of the `known` clusters.
        keys: The columns that identify a model.
        known: To resume from an earlier call, `get_last_appearances` applied to its result.

    Returns:
        One row per key, new `step` and `label`, with `n_documents`, `emitted` and `updates`.
        `born_step` and `born_label` identify the cluster first assigned the id. `stored_step`,
        `first` and `stored_label` form the id's sort key among the stored member sets.
    """
    if known is None:
        null_ids = {name: lit(None).cast("bigint") for name in _IDENTITY_COLUMNS}
        clusters = _with_containing_clusters(
            history.withColumn("is_new", lit(True)), keys
        ).withColumns(null_ids)
    else:
        cluster_key = [*keys, "step", "label"]
        known_steps = known.select(*keys, "step", lit(False).alias("is_new")).distinct()
        flagged = null_safe_join(history, known_steps, [*keys, "step"], "left").fillna(
            {"is_new": True}
        )
        ids = known.select(*cluster_key, *_IDENTITY_COLUMNS)
        clusters = null_safe_join(
            _with_containing_clusters(flagged, keys), ids, cluster_key, "left"
        )
    return route_by_size(
        materialize(clusters),
        keys,
        small=partial(_propagate_ids_by_key, keys=keys),
        large=partial(_propagate_ids_by_step, keys=keys),
    )


def get_last_appearances(tracked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest cluster for each id, active or not. This is the id's stored member set."""
    return get_latest_rows(tracked, [*keys, *BIRTH_COLUMNS], "step")


def _with_containing_clusters(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per cluster, listing in `homes` the later new clusters that fully contain it."""
    assignment = struct("step", "label", "first_seq", "is_new")
    trajectories = history.groupBy(*keys, "uuid").agg(
        collect_list(assignment).alias("path")
    )
    step = col("step")
    targets = F.filter(
        "path", lambda x: (x.step == step) | (x.is_new & (x.step > step))
    )
    transitions = (
        trajectories.select(*keys, "path", inline("path"))
        .select(*keys, "step", "label", "first_seq", explode(targets).alias("later"))
        .groupBy(*keys, "step", "label", col("later.step").alias("to_step"))
        .agg(
            count("*").alias("n"),
            F.min("first_seq").alias("first_seq"),
            F.min("later.label").alias("to_label"),
            (F.min("later.label") == F.max("later.label")).alias("together"),
        )
    )
    target = struct(col("to_step").alias("step"), col("to_label").alias("label"), "n")
    candidates = collect_list(when(col("together") & (col("to_step") > step), target))
    clusters = transitions.groupBy(*keys, "step", "label").agg(
        F.max("n").alias("n_documents"),
        F.min("first_seq").alias("first_seq"),
        candidates.alias("homes"),
    )
    supersets = F.filter(
        "homes", lambda candidate: candidate["n"] == col("n_documents")
    )
    return clusters.withColumn("homes", supersets)


def _propagate_ids_by_key(clusters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Propagate ids to containing clusters, processing each key within a single task.

    A cluster's id is a candidate for its `homes` until the id is assigned to another cluster.
    """

    def propagate_ids(table: pa.Table) -> Columns:
        candidates_by_cluster = defaultdict(list)
        last_step = {}
        active = set()
        tracked = []
        for step, rows in groupby(to_records(table), itemgetter("step")):
            previously_active, active = active, set()
            for row in rows:
                label, size = row["label"], row["n_documents"]
                if row["born_step"] is None:
                    candidates = candidates_by_cluster.pop((step, label), ())
                    eligible = [
                        entry
                        for entry, from_step in candidates
                        if last_step[entry] == from_step
                    ]
                    entry = best_match(eligible, size) or Entry(step, label)
                    entry.live = entry in previously_active
                    emitted = entry.give_to(step, label, row["first_seq"], size)
                    identity = [getattr(entry, name) for name in _IDENTITY_COLUMNS]
                    tracked.append((step, label, size, *identity, emitted))
                else:
                    entry = Entry(
                        n_documents=size,
                        **{name: row[name] for name in _IDENTITY_COLUMNS},
                    )
                last_step[entry] = step
                active.add(entry)
                for target in row["homes"]:
                    candidates_by_cluster[target["step"], target["label"]].append(
                        (entry, step)
                    )
        return to_columns(tracked, [*_BIGINT_COLUMNS, "emitted"])

    return apply_to_groups(clusters, keys, propagate_ids, TRACKED_SCHEMA, ["step"])


def _propagate_ids_by_step(clusters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Propagate ids iteratively, processing the nth new step of every key in iteration n."""
    spark = clusters.sparkSession
    is_new = col("born_step").isNull()
    steps = clusters.filter(is_new).select(*keys, "step").distinct()
    step_ranks = stage(number_rows(steps, keys, ["step"], "turn"))
    queue = stage(
        null_safe_join(clusters.drop(*_IDENTITY_COLUMNS), step_ranks, [*keys, "step"]),
        ["turn"],
    )

    processed = clusters.filter(~is_new).select(
        *keys, *_BIGINT_COLUMNS, "homes", lit(False).alias("emitted")
    )
    path = new_scratch_path(spark, "tracked-steps")
    schema = processed.schema
    append_batch(processed, path, 0)
    for rank in range(1, (step_ranks.agg(F.max("turn")).first()[0] or 0) + 1):
        current = queue.filter(col("turn") == rank)
        append_batch(
            _identify(current, processed, keys).select(*schema.names), path, rank
        )
        processed = read_batches(spark, path, schema)
    return (
        read_batches(spark, path, schema)
        .filter(col("batch") > 0)
        .drop("batch", "homes")
    )


def _identify(
    current: DataFrame, processed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Assign ids to the clusters of one step per key by matching against all previous steps."""
    cluster_key = [*keys, "step", "label"]
    last_steps = processed.groupBy(*keys).agg(F.max("step").alias("end"))
    was_active = (col("step") == col("end")).alias("live")
    entry = struct(
        *_STORED_COLUMNS, *BIRTH_COLUMNS, "updates", "n_documents", was_active
    ).alias("entry")
    known = null_safe_join(get_last_appearances(processed, keys), last_steps, keys)
    candidates = known.select(*keys, entry, inline("homes"))

    is_exact_match = col("entry.n_documents").eqNullSafe(col("n_documents"))
    best_matches = (
        null_safe_join(
            candidates, current.select(*cluster_key, "n_documents"), cluster_key
        )
        .groupBy(*cluster_key)
        .agg(F.min(struct(~is_exact_match, "entry"))["entry"].alias("entry"))
    )
    emitted = ~(is_exact_match & col("entry.live"))
    stored_columns = {
        name: when(is_exact_match, col(f"entry.{name}")).otherwise(col(current_name))
        for name, current_name in zip(_STORED_COLUMNS, ("step", "first_seq", "label"))
    }
    return null_safe_join(current, best_matches, cluster_key, "left").withColumns(
        {
            "born_step": coalesce("entry.born_step", "step"),
            "born_label": coalesce("entry.born_label", "label"),
            **stored_columns,
            "updates": coalesce("entry.updates", lit(0)) + emitted.cast("bigint"),
            "emitted": emitted,
        }
    )
