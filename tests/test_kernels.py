"""Test the task-local kernels with worked examples and against brute force on random input."""

import math
from copy import copy
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import brute_force
from topictide.kernels import regroup
from topictide.kernels.fold import Summaries, merge_into_summaries
from topictide.kernels.geometry import normalize_rows, nearest_means
from topictide.kernels.kmeans import fit_kmeans
from topictide.kernels.linking import union_edges
from topictide.kernels.online import KeyState, advance
from topictide.kernels.runs import last_occurrence_indices
from topictide.kernels.tracker import IdTracker
from topictide.settings import DEFAULT_RULE, TEXT_RULE, FitRule

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
seeds = st.integers(0, 2**32 - 1)

# "b80" is document b at 80 degrees. "1.2:ab" is update 2 of cluster 1, with members a and b.
TRACES = {
    "growth": ("a0 b10 c180 d170", ["1.1:a", "1.2:ab", "2.1:c", "2.2:cd"]),
    "loss and revival": (
        "a0 b80 c115 d60",
        ["1.1:a", "1.2:ab", "2.1:a 3.1:bc", "1.3:abd 4.1:c"],
    ),
    "just inside the radius": ("a0 b88", ["1.1:a", "1.2:ab"]),
    "just outside the radius": ("a0 b90", ["1.1:a", "2.1:b"]),
    "a repeat is silent but adds weight": ("a0 a0 b90", ["1.1:a", "", "1.2:ab"]),
    "an edit moves a document": ("a0 b10 a180", ["1.1:a", "1.2:ab", "2.1:a 3.1:b"]),
    "the radius is bounded, not the distance": (
        "a0 " * 6 + "g180",
        ["1.1:a", *[""] * 5, "1.2:ag"],
    ),
}


@pytest.mark.parametrize("case", TRACES)
def test_trace_emits_expected_updates(case):
    arrivals, expected = TRACES[case]
    state, labels, ids, emitted = KeyState(), {}, {}, []
    for seq, token in enumerate(arrivals.split()):
        angle = math.radians(int(token[1:]))
        vector = np.array([[math.cos(angle), math.sin(angle)]])
        state, moves, updates = advance(state, [seq], [token[0]], vector, DEFAULT_RULE)
        labels.update(
            {state.uuids[document - 1]: label for _, document, label in moves}
        )
        rows = []
        for update in sorted(updates, key=lambda update: update.first):
            cluster_number = ids.setdefault(
                (update.born_step, update.born_label), len(ids) + 1
            )
            members = "".join(
                uuid for uuid in sorted(labels) if labels[uuid] == update.label
            )
            rows.append(f"{cluster_number}.{update.updates}:{members}")
        emitted.append(" ".join(rows))
    assert emitted == expected


def random_arrivals(seed, count, *, with_ties=False):
    rng = np.random.default_rng(seed)
    points = (
        rng.choice([-1.0, 1.0], (count, 4))
        if with_ties
        else rng.normal(size=(count, 3))
    )
    return [
        {"seq": seq, "step": seq // 7, "uuid": str(rng.integers(30)), "vector": vector}
        for seq, vector in enumerate(normalize_rows(points), 1)
    ]


def columns(rows, *names):
    return [np.array([row[name] for row in rows]) for name in names]


def assert_same_updates(updates, uuids, expected):
    assert sorted(
        (row.step, uuids[row.first - 1], row.born_step, row.n_documents, row.updates)
        for row in updates
    ) == sorted(
        (row["step"], row["uuids"][0], row["id"][0], len(row["uuids"]), row["updates"])
        for row in expected
    )


@deterministic_settings
@given(seeds, st.integers(1, 90), st.booleans(), st.sampled_from([1, 500, 10**6]))
def test_updates_match_brute_force_for_any_batch_size(
    seed, batch_size, with_ties, cells_per_chunk
):
    arrivals = random_arrivals(seed, 90, with_ties=with_ties)
    state, actual = KeyState(), []
    with patch.object(regroup, "CELLS_PER_CHUNK", cells_per_chunk):
        for start in range(0, len(arrivals), batch_size):
            batch = columns(
                arrivals[start : start + batch_size], "seq", "uuid", "vector"
            )
            state, _, updates = advance(state, *batch, TEXT_RULE)
            actual += updates
    assert_same_updates(
        actual, state.uuids, brute_force.replay(arrivals, tie=TEXT_RULE.tie)
    )


@deterministic_settings
@given(seeds)
def test_stepwise_replay_matches_brute_force(seed):
    arrivals = random_arrivals(seed, 80)
    seqs, uuids, vectors, steps = columns(arrivals, "seq", "uuid", "vector", "step")
    _, _, updates = advance(KeyState(), seqs, uuids, vectors, DEFAULT_RULE, steps)
    assert_same_updates(updates, uuids, brute_force.replay(arrivals, "step"))


@deterministic_settings
@given(
    st.lists(
        st.dictionaries(st.integers(1, 6), st.integers(0, 2), min_size=1), max_size=25
    )
)
def test_tracker_matches_set_based_reference(history):
    registry = brute_force.ClusterRegistry()
    labels = {}
    moves = []
    expected = []
    for step, changes in enumerate(history):
        moves += [(step, *change) for change in changes.items() - labels.items()]
        labels.update(changes)
        clusters = {}
        for document, label in sorted(labels.items()):
            clusters.setdefault(label, []).append(document)
        expected += [
            cluster for cluster in registry.step(step, clusters) if cluster["emitted"]
        ]
    assert_same_updates(IdTracker().advance(moves), range(1, 7), expected)
    assert_same_updates(
        track_in_slices(moves, steps_per_slice=2), range(1, 7), expected
    )


def track_in_slices(moves, steps_per_slice):
    """Track each slice using only its moved documents' history and entries a dry run selects."""
    entries, history = [], []
    for _, slice_moves in groupby(moves, lambda move: move[0] // steps_per_slice):
        slice_moves = list(slice_moves)
        moved_docs = {document for _, document, _ in slice_moves}
        prior_moves = [move for move in history if move[1] in moved_docs]
        unmoved = {}
        for document, label in {
            document: label for _, document, label in history
        }.items():
            if document not in moved_docs:
                unmoved.setdefault(label, []).append(document)
        aggregated = [
            (0, min(members), label, len(members)) for label, members in unmoved.items()
        ]

        originals = {copy(entry): entry for entry in entries}
        selected = IdTracker(originals, prior_moves).rehearse(slice_moves)
        tracker = IdTracker(
            [originals[entry] for entry in selected], aggregated + prior_moves
        )
        yield from tracker.advance(slice_moves)
        entries, history = [
            *tracker.entries,
            *(originals.keys() - selected),
        ], history + slice_moves


def singleton_summaries(vectors):
    return Summaries.of_vectors(np.arange(len(vectors)), np.array(vectors, float))


@deterministic_settings
@given(seeds, st.floats(0.05, 1.1))
def test_merge_preserves_count_and_sum_and_bounds_radius(seed, threshold):
    vectors = normalize_rows(np.random.default_rng(seed).normal(size=(150, 4)))
    trace, n_processed = merge_into_summaries(
        singleton_summaries(vectors), 0, FitRule(threshold)
    )
    model = trace.take(last_occurrence_indices(trace.cf_id))
    assert n_processed == model.n.sum() == len(vectors)
    assert np.allclose(model.linear_sum.sum(axis=0), vectors.sum(axis=0))
    assert (1 - np.sum(model.means() ** 2, axis=1) <= threshold**2 + 1e-12).all()


def test_radius_threshold_is_inclusive():
    trace, _ = merge_into_summaries(
        singleton_summaries([[1, 0], [0.02, math.sqrt(1 - 0.02**2)]]), 0, DEFAULT_RULE
    )
    assert trace.n.tolist() == [1, 2]


def test_merge_stops_when_unloaded_summary_could_be_nearer():
    rows = singleton_summaries([[1, 0], [0.6, 0.8], [0.6, -0.8], [1, 0]])
    trace, n_processed = merge_into_summaries(
        rows, 1, DEFAULT_RULE, horizons=np.full(4, 1.0)
    )
    assert n_processed == 2
    assert trace.cf_id.tolist() == [0, 0, 2, 3]


def test_nearest_means_uses_euclidean_distance_and_breaks_ties_by_index():
    means = np.array([[0.1, 0.0], [0.8, 0.3], [0.8, -0.3]])
    assert nearest_means(np.array([[1.0, 0.0]]), means, count=4).tolist() == [
        [1, 2, 0, -1]
    ]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_edges_finds_min_node_of_each_component(edges):
    roots = union_edges(np.arange(20), *np.array(edges).T)
    assert dict(enumerate(roots)) == brute_force.connected_components(range(20), edges)


def test_kmeans_caps_centroids_at_distinct_point_count():
    points = np.repeat(np.eye(3), 5, axis=0)
    assert len(fit_kmeans(points, np.ones(len(points)), 20, passes=5)) == 3


@pytest.mark.parametrize("scale", [1.0, 1e25])
def test_nearest_means_resolves_differences_below_single_precision(scale):
    rng = np.random.default_rng(0)
    means = normalize_rows(rng.normal(size=(1, 64))) + 1e-8 * rng.normal(size=(40, 64))
    vectors = normalize_rows(rng.normal(size=(200, 64)))
    expected = np.linalg.norm(vectors[:, None] - means, axis=2).argsort(axis=1)[:, :2]
    assert np.array_equal(
        nearest_means(scale * vectors, scale * means, count=2), expected
    )
