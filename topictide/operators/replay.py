"""Replay stored arrivals from an empty state, reassigning all documents after each step."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lead, lit

from topictide.functions.scalars import hashed_id
from topictide.kernels.arrow import to_columns, to_matrix
from topictide.kernels.online import KeyState, advance
from topictide.kernels.tracker import Update
from topictide.operators.documents import get_latest_versions
from topictide.operators.fitting import fit_history
from topictide.operators.groups import (
    Columns,
    apply_to_groups,
    null_safe_join,
    route_by_size,
)
from topictide.operators.history import BIRTH_COLUMNS, track_history
from topictide.operators.nearest import assign_clusters, compute_centroids
from topictide.session import stage
from topictide.settings import DEFAULT_RULE, FitRule, Limits

_BIGINT_COLUMNS = ("step", *BIRTH_COLUMNS, "updates", "n_documents")


def replay_updates(
    arrivals: DataFrame, keys: Sequence[str], rule: FitRule = DEFAULT_RULE
) -> DataFrame:
    """Replay `arrivals` (keys, step, seq, uuid, vector). Intended for few steps, such as days.

    Returns:
        One row per key, `step` and changed cluster: `cluster_id`, `born_step`, `updates`,
        `n_documents` and `first_uuid`, its earliest member.
    """
    updates = route_by_size(
        arrivals.select(*keys, "step", "seq", "uuid", "vector"),
        keys,
        small=partial(_replay_by_key, keys=keys, rule=rule),
        large=lambda subset: _replay_in_tables(stage(subset), keys, rule),
        limit=Limits.of(arrivals.sparkSession).tile_rows,
    )
    return with_cluster_id(updates, keys).drop("born_label")


def with_cluster_id(clusters: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `cluster_id`, a hash of the cluster's keys and its step and label at creation."""
    return clusters.withColumn(
        "cluster_id", hashed_id(*map(col, [*keys, *BIRTH_COLUMNS]))
    )


def label_history(
    arrivals: DataFrame, centroids: DataFrame, keys: Sequence[str], tie: float
) -> DataFrame:
    """Find each document's nearest centroid at multiple steps in a single search.

    Args:
        arrivals: (keys, step, seq, uuid, vector), and `steps`, the array of steps to report.
        centroids: (keys, step, cf_id, centroid), with a full model snapshot for each such step.
        keys: The columns that identify a model.
        tie: The tolerance for equal distances.

    Returns:
        (keys, step, uuid, first_seq, last_seq, label) for the documents received as of each step.
    """
    # Including superseded versions is cheaper than shuffling vectors to deduplicate them first.
    steps_since_arrival = F.filter("steps", lambda step: step >= col("step"))
    exploded = arrivals.select(
        *keys, explode(steps_since_arrival).alias("step"), "seq", "uuid", "vector"
    )
    assigned = assign_clusters(exploded, centroids, ["seq"], [*keys, "step"], tie)
    return get_latest_versions(
        assigned.withColumnRenamed("cf_id", "label"), [*keys, "step"], ["label"]
    )


def _replay_by_key(
    arrivals: DataFrame, keys: Sequence[str], rule: FitRule
) -> DataFrame:
    def replay_group(table: pa.Table) -> Columns:
        seqs, uuids, steps = (
            table[name].to_numpy() for name in ("seq", "uuid", "step")
        )
        _, _, updates = advance(
            KeyState(), seqs, uuids, to_matrix(table["vector"]), rule, steps
        )
        first_uuids = [uuids[update.first - 1] for update in updates]
        return {**to_columns(updates, Update._fields), "first_uuid": first_uuids}

    schema = ", ".join(
        [*(f"{name} bigint" for name in _BIGINT_COLUMNS), "first_uuid string"]
    )
    return apply_to_groups(arrivals, keys, replay_group, schema, ["seq"])


def _replay_in_tables(
    arrivals: DataFrame, keys: Sequence[str], rule: FitRule
) -> DataFrame:
    """Replay large keys using distributed DataFrame operations.

    Fitting does not depend on assignment, so one pass yields the model for every step.
    """
    steps_by_key = stage(
        arrivals.groupBy(*keys).agg(collect_set("step").alias("steps"))
    )
    valid_until = lead("step").over(Window.partitionBy(*keys, "cf_id").orderBy("step"))
    valid_steps = F.filter(
        "steps",
        lambda step: (step >= col("step")) & coalesce(step < col("until"), lit(True)),
    )
    centroid_versions = compute_centroids(
        fit_history(arrivals, keys, rule), *keys, "step", valid_until.alias("until")
    )
    centroids = null_safe_join(centroid_versions, steps_by_key, keys).select(
        *keys, explode(valid_steps).alias("step"), "cf_id", "centroid"
    )
    history = label_history(
        null_safe_join(arrivals, steps_by_key, keys), stage(centroids), keys, rule.tie
    )
    uuid_lookup = arrivals.select(
        *keys, col("seq").alias("first"), col("uuid").alias("first_uuid")
    )
    changed = track_history(stage(history), keys).filter("emitted")
    return null_safe_join(changed, uuid_lookup, [*keys, "first"]).select(
        *keys, *_BIGINT_COLUMNS, "first_uuid"
    )
