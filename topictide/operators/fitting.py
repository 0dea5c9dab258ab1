"""Fit one model per key, exactly as if its vectors were merged sequentially in `seq` order.

A model is a table of summaries (keys, cf_id, n, linear_sum, squared_sum); `cf_id` is the `seq`
of the arrival that created the summary.

Keys that fit in a single task are processed there. Larger keys are processed in bounded slices,
with the model stored in tables. Once the model itself is too large for a task, a distributed
nearest-neighbour search selects candidate summaries for each vector, and the slice's task receives
only those. All paths produce the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, floor, get, lit

from topictide.kernels.fold import Summaries, merge_into_summaries
from topictide.kernels.runs import last_occurrence_indices
from topictide.operators.groups import (
    Columns,
    apply_to_groups,
    null_safe_join,
    get_latest_rows,
    route_by_size,
    stack,
)
from topictide.operators.nearest import (
    NeighbourSearch,
    SearchOptions,
    compute_centroids,
)
from topictide.operators.ordered import number_rows
from topictide.session import materialize, run_concurrently, stage, new_staging_path
from topictide.settings import DEFAULT_RULE, FitRule, Limits
from topictide.sources.commits import append_batch, read_batches
from topictide.sources.tables import SUMMARY_SCHEMA

SUMMARY_COLUMNS = list(Summaries._fields)

_SHORTLIST = 8
_CHANGES_PER_SNAPSHOT = 16


def to_singleton_summaries(
    arrivals: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Convert each arrival (`seq`, unit `vector`) to a single-vector summary."""
    return arrivals.select(
        *extra_columns,
        col("seq").alias("cf_id"),
        lit(1).cast("bigint").alias("n"),
        col("vector").cast("array<double>").alias("linear_sum"),
        lit(1.0).alias("squared_sum"),
    )


def fit_clusters(
    arrivals: DataFrame,
    keys: Sequence[str],
    rule: FitRule = DEFAULT_RULE,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Fit each key's model on `arrivals` (keys, seq, vector), resuming from `prior` if given."""
    return fit_history(arrivals.withColumn("step", lit(0)), keys, rule, prior).drop(
        "step"
    )


def fit_history(
    arrivals: DataFrame,
    keys: Sequence[str],
    rule: FitRule = DEFAULT_RULE,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Like `fit_clusters`, but return a version of each summary for every `step` that changed it.

    Within a key, steps must be non-decreasing in `seq` order. `prior` summaries appear at step 0.
    """
    rows = to_singleton_summaries(
        arrivals, *keys, col("step").cast("bigint"), lit(False).alias("fitted")
    )
    if prior is not None:
        state_columns = lit(0).alias("step"), lit(True).alias("fitted")
        rows = rows.unionByName(prior.select(*keys, *state_columns, *SUMMARY_COLUMNS))
    return route_by_size(
        rows,
        keys,
        small=lambda df: _fit_by_key(df, keys, rule).drop("changed"),
        large=lambda df: _fit_in_slices(materialize(df), keys, rule),
    ).select(*keys, "step", *SUMMARY_COLUMNS)


def fit_thresholds(
    arrivals: DataFrame, keys: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Like `fit_clusters`, but fit one model per key and `threshold`."""
    rules = [FitRule(float(threshold)) for threshold in sorted(set(thresholds))]

    def fit_group(table: pa.Table) -> Columns:
        traces = [
            merge_into_summaries(Summaries.from_table(table), 0, rule)[0]
            for rule in rules
        ]
        combined = Summaries(*map(np.concatenate, zip(*traces)))
        threshold = np.repeat([rule.threshold for rule in rules], len(table))
        last_idx = last_occurrence_indices(threshold, combined.cf_id)
        return {"threshold": threshold[last_idx], **combined.take(last_idx).columns()}

    def fit_small_keys(df: DataFrame) -> DataFrame:
        schema = f"threshold double, {SUMMARY_SCHEMA}"
        return apply_to_groups(
            to_singleton_summaries(df, *keys), keys, fit_group, schema, ["cf_id"]
        )

    def fit_large_keys(df: DataFrame) -> DataFrame:
        staged = stage(df)
        jobs = [partial(fit_clusters, staged, keys, rule) for rule in rules]
        models = zip(run_concurrently(df.sparkSession, *jobs), rules)
        return stack(
            *(fit.withColumn("threshold", lit(rule.threshold)) for fit, rule in models)
        )

    vectors = arrivals.select(*keys, "seq", "vector")
    return route_by_size(vectors, keys, small=fit_small_keys, large=fit_large_keys)


def _fit_by_key(rows: DataFrame, keys: Sequence[str], rule: FitRule) -> DataFrame:
    """Merge the rows that are not yet `fitted`, returning one row per key, step and summary.

    If there is a `horizon` column, fitting stops at the first row whose distance exceeds its
    horizon; that row and all later ones stay unfitted. Summaries created or updated by this call
    are flagged as `changed`.
    """

    def fit_group(table: pa.Table) -> Columns:
        bounds = (
            table["horizon"].to_numpy() if "horizon" in table.column_names else None
        )
        n_fitted = np.count_nonzero(table["fitted"])
        steps = table["step"].to_numpy()
        trace, stop_idx = merge_into_summaries(
            Summaries.from_table(table), n_fitted, rule, bounds
        )
        last_idx = last_occurrence_indices(steps, trace.cf_id)
        flags = {
            "fitted": last_idx < stop_idx,
            "changed": (last_idx >= n_fitted) & (last_idx < stop_idx),
        }
        return {"step": steps[last_idx], **flags, **trace.take(last_idx).columns()}

    schema = f"step bigint, fitted boolean, changed boolean, {SUMMARY_SCHEMA}"
    return apply_to_groups(rows, keys, fit_group, schema, [desc("fitted"), "cf_id"])


def _fit_in_slices(rows: DataFrame, keys: Sequence[str], rule: FitRule) -> DataFrame:
    """Fit all large keys in parallel, one slice of arrivals at a time."""
    limit = Limits.of(rows.sparkSession).task_rows
    numbered = number_rows(rows.filter(~col("fitted")), keys, ["cf_id"], "position")
    queue = stage(
        numbered.withColumn("page", floor((col("position") - 1) / limit)), ["page"]
    )
    max_position = queue.agg(F.max("position")).first()[0] or 0

    log = _ModelLog(rows.filter("fitted"), keys)
    offset = 0
    fits_in_task = True
    while offset < max_position:
        fits_in_task = fits_in_task and log.largest_model() <= limit
        end = offset + (limit if fits_in_task else max(limit // _SHORTLIST, 1))
        pending = queue.filter(
            col("page").between(offset // limit, (end - 1) // limit)
            & col("position").between(offset + 1, end)
        ).select(*rows.columns)
        while not pending.isEmpty():
            model = null_safe_join(
                log.current(), pending.select(*keys).distinct(), keys, "left_semi"
            )
            if not fits_in_task:
                pending, model = _select_candidate_summaries(
                    pending, model, keys, rule.tie
                )
            merged = materialize(_fit_by_key(stack(pending, model), keys, rule))
            log.append(merged.filter("changed"))
            pending = merged.filter(~col("fitted")).drop("changed")
        offset = end
    return log.versions()


class _ModelLog:
    """Stores the summaries of large keys as a changelog with periodic snapshots."""

    def __init__(self, prior: DataFrame, keys: Sequence[str]) -> None:
        self._spark = prior.sparkSession
        self._keys = keys
        self._schema = prior.schema
        self._table = new_staging_path(self._spark)
        append_batch(prior, self._table, 0)
        self._snapshot = self._changes(after=-1)
        self._snapshot_batch = 0
        self._last_batch = 0

    def _changes(self, after: int) -> DataFrame:
        changelog = read_batches(self._spark, self._table, self._schema)
        return changelog.filter(col("batch") > after).drop("batch")

    def append(self, changed: DataFrame) -> None:
        """Append the summaries created or updated by a slice."""
        self._last_batch += 1
        append_batch(changed.select(*self._schema.names), self._table, self._last_batch)
        if self._last_batch % _CHANGES_PER_SNAPSHOT == 0:
            self._snapshot, self._snapshot_batch = (
                materialize(self.current()),
                self._last_batch,
            )

    def current(self) -> DataFrame:
        """Return the latest version of every summary."""
        summary_key = [*self._keys, "cf_id"]
        recent = self._changes(after=self._snapshot_batch)
        unchanged = null_safe_join(
            self._snapshot, recent.select(*summary_key), summary_key, "left_anti"
        )
        return unchanged.unionByName(get_latest_rows(recent, summary_key, "n"))

    def largest_model(self) -> int:
        """Return the maximum number of summaries for any key."""
        return (
            self.current().groupBy(*self._keys).count().agg(F.max("count")).first()[0]
            or 0
        )

    def versions(self) -> DataFrame:
        """Return the state of each summary after every step that changed it."""
        return get_latest_rows(
            self._changes(after=-1), [*self._keys, "step", "cf_id"], "n"
        )


def _select_candidate_summaries(
    pending: DataFrame, model: DataFrame, keys: Sequence[str], tie: float
) -> tuple[DataFrame, DataFrame]:
    """Return the pending rows with a `horizon` column, and their nearest summaries.

    `horizon` is a lower bound on the row's distance to any pruned summary. Pruned summaries do not
    change during the slice, so the best match within the bound is the best in the whole model.
    """
    search = NeighbourSearch(
        compute_centroids(model, *keys), keys, SearchOptions(_SHORTLIST, tie)
    )
    matches = stage(
        search.find(pending.withColumnRenamed("linear_sum", "vector"), ["cf_id"])
    )
    kth_distance = get("neighbours", _SHORTLIST - 1)["distance"]
    rows = matches.withColumnRenamed("vector", "linear_sum").withColumn(
        "horizon", coalesce(kth_distance - tie, lit(math.inf))
    )
    candidates = matches.select(
        *keys, explode("neighbours.cf_id").alias("cf_id")
    ).distinct()
    return rows.drop("neighbours"), null_safe_join(
        model, candidates, [*keys, "cf_id"], "left_semi"
    )
