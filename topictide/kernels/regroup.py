"""Detect nearest-mean reassignments for a block of documents as the means are updated.

Documents are independent of each other here, so a key's documents can be split into any number
of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from topictide.kernels.geometry import (
    CELLS_PER_CHUNK,
    ROUNDING_TOLERANCE,
    argmin_with_ties,
    nearest_means,
    row_chunks,
    squared_distances,
    squared_norms,
)
from topictide.kernels.runs import run_starts

_NEVER = np.iinfo(np.int64).max
_SEGMENTS_PER_DOUBLING = 3
_SMALL_STEP_COUNT = 32


class VersionedMeans(NamedTuple):
    """Versioned means of `n` vectors, keyed by `name` and valid for steps in [`since`, `until`)."""

    name: np.ndarray
    since: np.ndarray
    until: np.ndarray
    n: np.ndarray
    vector: np.ndarray

    @classmethod
    def of(
        cls, name: np.ndarray, step: np.ndarray, n: np.ndarray, vector: np.ndarray
    ) -> VersionedMeans:
        """Build versions sorted by name and step, each valid until the next with the same name."""
        versions = cls(name, step, np.full(len(name), _NEVER), n, vector).take(
            np.lexsort((step, name))
        )
        np.copyto(
            versions.until[:-1],
            versions.since[1:],
            where=versions.name[:-1] == versions.name[1:],
        )
        return versions

    def take(self, rows: np.ndarray | slice) -> VersionedMeans:
        """Return the versions selected by `rows`."""
        return VersionedMeans(*(column[rows] for column in self))

    def during(self, start: int, end: int) -> VersionedMeans:
        """Clip validity intervals to [`start`, `end`), dropping versions that do not overlap it."""
        since = np.maximum(self.since, start)
        until = np.minimum(self.until, end)
        return self._replace(since=since, until=until).take(since < until)


def find_moves(
    documents: VersionedMeans, means: VersionedMeans, after: int, tie: float
) -> np.ndarray:
    """Return a (step, document, label) row for each initial assignment or change of nearest mean.

    Only steps greater than `after` are returned, in ascending order.
    """
    assignments = _candidate_assignments(
        documents.during(after, _NEVER), means.during(after, _NEVER), tie
    )
    rows = np.concatenate([np.column_stack(columns) for columns in assignments])
    rows = rows[np.lexsort((rows[:, 0], rows[:, 1]))]
    moves = rows[run_starts(rows[:, 1], rows[:, 2])]
    moves = moves[moves[:, 0] > after]
    return moves[np.argsort(moves[:, 0], kind="stable")]


def _candidate_assignments(
    documents: VersionedMeans, means: VersionedMeans, tie: float
) -> Iterator[tuple]:
    """Yield (step, document, nearest label) columns for a set of steps covering every change.

    Most documents have a single candidate label throughout. For the rest, the step range is
    bisected to tighten the bounds until evaluating every step is cheap.
    """
    steps = np.union1d(documents.since, means.since)
    if (
        len(steps) <= _SMALL_STEP_COUNT
        and len(documents.name) * len(means.name) > CELLS_PER_CHUNK
    ):
        yield from (_assign_at_step(documents, means, step, tie) for step in steps)
        return
    if not len(documents.name):
        return
    rows, labels = map(np.concatenate, zip(*_candidate_labels(documents, means, tie)))
    is_resolved = np.bincount(rows)[rows] == 1
    yield documents.since[rows[is_resolved]], documents.name[rows[is_resolved]], labels[
        is_resolved
    ]
    if is_resolved.all():
        return

    documents, labels = documents.take(np.unique(rows[~is_resolved])), np.unique(
        labels[~is_resolved]
    )
    means = means.take(np.isin(means.name, labels))
    steps = np.union1d(documents.since, means.since)
    if len(documents.name) * len(labels) * len(steps) <= CELLS_PER_CHUNK:
        yield _assign_at_all_steps(documents, means, labels, steps, tie)
        return
    midpoint = steps[len(steps) // 2]
    for start, end in ((steps[0], midpoint), (midpoint, _NEVER)):
        yield from _candidate_assignments(
            documents.during(start, end), means.during(start, end), tie
        )


def _candidate_labels(
    documents: VersionedMeans, means: VersionedMeans, tie: float
) -> Iterator[tuple]:
    """Yield (document row, label) columns for every label that could be nearest at some step.

    The mean of a large cluster drifts slowly, so each mean's trajectory is split into a few
    segments, each approximated by a bounding ball.
    """
    segment_starts = run_starts(
        means.name, np.floor(_SEGMENTS_PER_DOUBLING * np.log2(means.n))
    )
    balls = means.take(segment_starts)._replace(
        until=np.maximum.reduceat(means.until, segment_starts)
    )
    drift = means.vector - np.repeat(
        balls.vector, np.diff(segment_starts, append=len(means.name)), axis=0
    )
    radii = (
        np.sqrt(np.maximum.reduceat(squared_norms(drift), segment_starts))
        + 2 * ROUNDING_TOLERANCE**0.5
    )
    label_starts = run_starts(balls.name)

    for chunk in row_chunks(len(documents.name), len(segment_starts)):
        since = documents.since[chunk, None]
        until = documents.until[chunk, None]
        distances = np.sqrt(
            np.abs(squared_distances(documents.vector[chunk], balls.vector))
        )
        overlaps = (balls.since < until) & (since < balls.until)
        # Any label that exists from the start gives an upper bound on the nearest distance.
        upper_bounds = np.maximum.reduceat(
            (distances + radii) * overlaps, label_starts, axis=1
        )
        upper_bounds[since < balls.since[label_starts]] = np.inf
        is_candidate = overlaps & (
            distances - radii <= upper_bounds.min(axis=1, keepdims=True) + tie
        )
        rows, columns = np.nonzero(
            np.logical_or.reduceat(is_candidate, label_starts, axis=1)
        )
        yield rows + chunk.start, balls.name[label_starts[columns]]


def _assign_at_step(
    documents: VersionedMeans, means: VersionedMeans, step: int, tie: float
) -> tuple:
    active_documents = documents.during(step, step + 1)
    active_means = means.during(step, step + 1)
    nearest = nearest_means(active_documents.vector, active_means.vector, tie=tie)[:, 0]
    return active_documents.since, active_documents.name, active_means.name[nearest]


def _assign_at_all_steps(
    documents: VersionedMeans,
    means: VersionedMeans,
    labels: np.ndarray,
    steps: np.ndarray,
    tie: float,
) -> tuple:
    """Forward-fill each label's version across all steps and return the nearest-label changes."""
    # Column 0 of the distances is an infinite sentinel for labels that do not exist yet.
    version_indices = np.zeros((len(steps), len(labels)), np.int64)
    cells = np.searchsorted(steps, means.since), np.searchsorted(labels, means.name)
    version_indices[cells] = np.arange(len(means.name)) + 1
    sq_dists = np.full((len(documents.name), len(means.name) + 1), np.inf)
    sq_dists[:, 1:] = squared_distances(documents.vector, means.vector)

    nearest = argmin_with_ties(sq_dists[:, np.maximum.accumulate(version_indices)], tie)
    is_active = (documents.since[:, None] <= steps) & (steps < documents.until[:, None])
    nearest[~is_active] = -1
    rows, columns = np.nonzero(is_active & (np.diff(nearest, prepend=-1) != 0))
    return steps[columns], documents.name[rows], labels[nearest[rows, columns]]
