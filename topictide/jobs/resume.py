"""Merge a backlog of arrivals into a saved state, or migrate the state to another encoder.

Both jobs write one new version to the target, with changed clusters in its `updates` table. The
source state is never modified, so it remains usable if a job is interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topictide.encoders import Encoder
from topictide.operators.documents import upsert_documents
from topictide.operators.embedding import vectorize_texts
from topictide.operators.fitting import fit_clusters
from topictide.operators.groups import broadcast_if_small
from topictide.operators.nearest import assign_clusters, compute_centroids
from topictide.operators.tracking import track_step
from topictide.operators.validity import filter_valid, filter_invalid, require_valid
from topictide.session import materialize, stage
from topictide.settings import DEFAULT_RULE, FitRule
from topictide.sources.state import (
    FEED,
    SavedState,
    require_no_saved_state,
    write_state,
)


def resume_saved_state(
    state: SavedState, arrivals: DataFrame, target: str, rule: FitRule = DEFAULT_RULE
) -> DataFrame:
    """Merge a backlog of (feed, seq, uuid, text, vector, status) rows into a state in one step.

    The state tracks processed `seq` values and skips them on later runs, so `target` can be the
    state's own directory and the job can run incrementally on a growing table. Late arrivals are
    processed as new rows. Invalid arrivals are written to the version's `quarantine` table.

    Returns:
        Documents from feeds with a model, with `cf_id`, `cluster_id`, `inherited_id`, `updates`.
    """
    processed_seqs = arrivals.select("seq")
    if state.taken is not None:
        # Find unprocessed sequence numbers first to avoid shuffling a large backlog's vectors.
        new_seqs = stage(processed_seqs.join(state.taken, "seq", "left_anti"))
        arrivals = arrivals.join(broadcast_if_small(new_seqs), "seq", "left_semi")
        processed_seqs = state.taken.union(new_seqs)
    valid_arrivals = filter_valid(arrivals)
    merged_state = SavedState(
        upsert_documents(state.documents, valid_arrivals, FEED).drop("outcome"),
        fit_clusters(valid_arrivals, FEED, rule, prior=state.summaries),
        state.registry,
        processed_seqs,
    )
    return _reassign_and_write(
        merged_state, target, rule, quarantine=filter_invalid(arrivals)
    )


def reembed_saved_state(
    state: SavedState, encoder: Encoder, target: str, rule: FitRule = DEFAULT_RULE
) -> DataFrame:
    """Re-embed the stored texts and refit, preserving cluster IDs where membership allows.

    To prevent data loss, the job fails if the encoder produces any invalid vector. Vectors from
    different encoders are incompatible, so `target` must not already contain a state.

    Returns:
        The documents, with their new `vector`, `cf_id`, `cluster_id`, `inherited_id`, `updates`.
    """
    require_no_saved_state(state.documents.sparkSession, target)
    texts = state.documents.drop("vector").withColumn("seq", col("first_seq"))
    embedded = materialize(require_valid(vectorize_texts(texts, encoder)))
    refitted_state = SavedState(
        embedded.select(*state.documents.columns),
        fit_clusters(embedded, FEED, rule),
        state.registry,
        state.taken,
    )
    return _reassign_and_write(refitted_state, target, rule)


def _reassign_and_write(
    state: SavedState, target: str, rule: FitRule, **extra_tables: DataFrame
) -> DataFrame:
    """Reassign documents to clusters, update cluster IDs and the registry, and write the state."""
    summaries = materialize(state.summaries)
    assigned = stage(
        assign_clusters(
            state.documents,
            compute_centroids(summaries, *FEED),
            ["uuid"],
            FEED,
            rule.tie,
        )
    )
    has_model = col("cf_id").isNotNull()
    labels = assigned.filter(has_model).withColumnsRenamed(
        {"cf_id": "label", "cluster_id": "previous_id"}
    )
    tracked = track_step(labels, state.registry)

    columns = state.documents.columns
    documents = tracked.assignments().select(*columns)
    documents = documents.unionByName(assigned.filter(~has_model).select(*columns))
    write_state(
        SavedState(documents, summaries, tracked.merged_registry(), state.taken),
        target,
        updates=tracked.announced().drop("vector", "distance", "label"),
        **extra_tables,
    )
    return tracked.assignments("inherited_id", "updates").withColumnRenamed(
        "label", "cf_id"
    )
