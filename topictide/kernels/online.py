"""Fitting, reassignment and stable id tracking for a key small enough to run in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from topictide.kernels.fold import Summaries, merge_into_summaries
from topictide.kernels.regroup import VersionedMeans, find_moves
from topictide.kernels.runs import last_occurrence_indices
from topictide.kernels.tracker import (
    ENTRY_FIELDS,
    Entry,
    IdTracker,
    Update,
    entry_values,
)
from topictide.settings import FitRule

KEY_STATE_SCHEMA = (
    "seqs array<bigint>, uuids array<string>, vectors binary, summaries binary, moves binary, "
    "entries binary"
)


class KeyState(NamedTuple):
    """Per-key state persisted between batches as serialized matrices. Text is not stored.

    Records are numbered from 1 in arrival order. A document's id is the number of its first
    record, and a label is the number of the record that created its summary.
    """

    seqs: Sequence[int] = ()
    uuids: Sequence[str] = ()
    vectors: bytes = b""
    summaries: bytes = b""
    moves: bytes = b""
    entries: bytes = b""


def advance(
    state: KeyState,
    seqs: Sequence[int],
    uuids: Sequence[str],
    vectors: np.ndarray,
    rule: FitRule,
    steps: np.ndarray | None = None,
) -> tuple[KeyState, list[list[int]], list[Update]]:
    """Apply a batch of unit vectors to the state in the given order.

    Each record's step defaults to its record number. If provided, `steps` holds the ascending
    steps of all records so far, both existing and new.

    Returns:
        The new state, the moves (step, document, label) and the updates.
    """
    n_existing = len(state.uuids)
    dim = vectors.shape[1]
    uuids, record_numbers = [*state.uuids, *uuids], np.arange(
        n_existing + len(vectors)
    ) + 1
    steps = record_numbers if steps is None else steps
    prior_step = steps[n_existing] - 1

    prior = _unpack_model(state.summaries, dim)
    incoming = Summaries.of_vectors(record_numbers[n_existing:], vectors)
    snapshots, _ = merge_into_summaries(
        Summaries(*map(np.concatenate, zip(prior, incoming))), len(prior.n), rule
    )
    fitted_at = np.concatenate([np.full(len(prior.n), prior_step), steps[n_existing:]])
    means = VersionedMeans.of(
        snapshots.cf_id, fitted_at, snapshots.n, snapshots.means()
    )

    first_seen: dict[str, int] = {}
    document_ids = np.array(
        [first_seen.setdefault(uuid, number) for number, uuid in enumerate(uuids, 1)]
    )
    all_vectors = np.concatenate([_unpack(state.vectors, np.float64, dim), vectors])
    documents = VersionedMeans.of(
        document_ids, steps, np.ones_like(document_ids), all_vectors
    )
    moves = find_moves(documents, means, prior_step, rule.tie)

    entries = [
        Entry(*row)
        for row in _unpack(state.entries, np.int64, len(ENTRY_FIELDS)).tolist()
    ]
    tracker = IdTracker(entries, _unpack(state.moves, np.int64, 3).tolist())
    updates = list(tracker.advance(moves.tolist()))

    new_state = KeyState(
        [*state.seqs, *seqs],
        uuids,
        all_vectors.tobytes(),
        np.column_stack(
            snapshots.take(last_occurrence_indices(snapshots.cf_id))
        ).tobytes(),
        state.moves + moves.tobytes(),
        np.array(
            [entry_values(entry) for entry in tracker.entries], np.int64
        ).tobytes(),
    )
    return new_state, moves.tolist(), updates


def _unpack(packed: bytes, dtype: type, n_columns: int) -> np.ndarray:
    return np.frombuffer(packed, dtype).reshape(-1, n_columns)


def _unpack_model(packed: bytes, dim: int) -> Summaries:
    rows = _unpack(packed, np.float64, dim + 3)
    return Summaries(*rows[:, :2].astype(np.int64).T, rows[:, 2:-1], rows[:, -1])
