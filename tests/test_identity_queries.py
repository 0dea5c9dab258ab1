"""Tests for cluster ID assignment queries against a set-based reference implementation."""

from itertools import combinations, pairwise

import pytest

from tests.support.brute_force import ClusterRegistry
from tests.support.compare import (
    assert_one_to_one,
    assert_same_rows,
    group_rows,
    collect_rows,
    drop_columns,
)
from topictide.plans import identity


def group_uuids_by_label(rows):
    sorted_rows = sorted(rows, key=lambda row: (row["first_seq"], row["model_label"]))
    return {
        label: [row["uuid"] for row in members]
        for label, members in group_rows(sorted_rows, "model_label").items()
    }


def inherited_id_or_none(cluster_id):
    return cluster_id if isinstance(cluster_id, str) else None


def assert_new_ids_are_unused(rows, data):
    saved_ids = {entry["cluster_id"] for entry in data.rows("saved_registry")}
    for row in rows:
        assert row["inherited_id"] == (
            row["cluster_id"] if row["cluster_id"] in saved_ids else None
        )


def test_stabilize_cluster_ids(spark, data):
    saved_entries = group_rows(data.rows("saved_registry"), "feed")
    expected = [
        {"feed": feed, "uuid": uuid}
        | {
            "model_label": cluster["label"],
            "inherited_id": inherited_id_or_none(cluster["id"]),
        }
        for feed, rows in group_rows(data.rows("model_labels"), "feed").items()
        for cluster in ClusterRegistry(saved_entries[feed]).step(
            0, group_uuids_by_label(rows)
        )
        for uuid in cluster["uuids"]
    ]
    actual = collect_rows(identity.stabilize_cluster_ids(spark, data.path))
    assert_same_rows(drop_columns(actual, "cluster_id"), expected)
    assert_one_to_one(actual, "cluster_id", "feed", "model_label")
    assert_new_ids_are_unused(actual, data)
    assert_same_rows(
        collect_rows(identity.stabilize_cluster_ids(spark, data.path)), actual
    )


@pytest.mark.also_split
def test_merge_registry(spark, data):
    saved_entries = group_rows(data.rows("saved_registry"), "feed")
    labels = group_rows(data.rows("model_labels"), "feed")
    expected = []
    for feed in {*saved_entries, *labels}:
        registry = ClusterRegistry(saved_entries[feed])
        before = dict(registry.sets)
        registry.step(0, group_uuids_by_label(labels[feed]))
        for position, (cluster_id, members) in enumerate(registry.sets, 1):
            outcome = "kept" if before.get(cluster_id) == members else "grown"
            expected.append(
                {
                    "feed": feed,
                    "place": position,
                    "inherited_id": inherited_id_or_none(cluster_id),
                }
                | {
                    "outcome": outcome if cluster_id in before else "added",
                    "members": sorted(members),
                }
            )
    actual = collect_rows(identity.merge_registry(spark, data.path))
    assert_same_rows(drop_columns(actual, "cluster_id"), expected)
    assert_one_to_one(actual, "cluster_id", "feed", "place")
    assert_new_ids_are_unused(actual, data)


@pytest.mark.also_split
def test_track_cluster_history(spark, data):
    expected = []
    for feed, rows in group_rows(data.rows("label_history"), "feed").items():
        registry = ClusterRegistry()
        expected += [
            {
                "feed": feed,
                "step": step,
                "model_label": cluster["label"],
                "born_step": cluster["id"][0],
                "born_label": cluster["id"][1],
                "n_documents": len(cluster["uuids"]),
                "emitted": cluster["emitted"],
                "updates": cluster["updates"],
            }
            for step, step_rows in sorted(group_rows(rows, "step").items())
            for cluster in registry.step(step, group_uuids_by_label(step_rows))
        ]
    assert_same_rows(
        collect_rows(identity.track_cluster_history(spark, data.path)), expected
    )


def test_step_agreement(spark, data):
    expected = []
    for feed, rows in group_rows(data.rows("label_history"), "feed").items():
        step_labels = {
            step: {row["uuid"]: row["model_label"] for row in step_rows}
            for step, step_rows in group_rows(rows, "step").items()
        }
        for previous, step in pairwise(sorted(step_labels)):
            key = {"feed": feed, "step": step, "previous_step": previous}
            expected.append(
                key | compute_agreement(step_labels[previous], step_labels[step])
            )
    assert_same_rows(collect_rows(identity.step_agreement(spark, data.path)), expected)


def compute_agreement(old, new):
    common_uuids = old.keys() & new.keys()
    pairs = list(combinations(common_uuids, 2))
    before, after = (
        {(a, b) for a, b in pairs if labels[a] == labels[b]} for labels in (old, new)
    )
    adjusted_rand = None
    if pairs:
        expected_index = len(before) * len(after) / len(pairs)
        denominator = (len(before) + len(after)) / 2 - expected_index
        adjusted_rand = (
            (len(before & after) - expected_index) / denominator if denominator else 1.0
        )
    return {
        "n_common": len(common_uuids),
        "pairs_split": len(before - after),
        "pairs_joined": len(after - before),
        "adjusted_rand": adjusted_rand,
    }
