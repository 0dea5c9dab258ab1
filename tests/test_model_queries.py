"""Tests for model fitting and search queries against brute-force NumPy references."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests.support.brute_force import (
    SerialModel,
    added,
    connected_components,
    mean_of,
    radius_of,
    singleton_summary,
)
from tests.support.compare import (
    TOLERANCE,
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
)
from topictide.plans import modelling

pytestmark = pytest.mark.also_split


def test_fit_clusters(spark, data):
    expected = [
        {
            **row,
            "feed": feed,
            "centroid": mean_of(row).tolist(),
            "radius": radius_of(row),
        }
        for feed, arrivals in group_rows(data.arrivals(), "feed").items()
        for row in SerialModel().fit(arrivals).summaries
    ]
    actual = modelling.fit_clusters(spark, data.path)
    assert_same_rows(
        collect_rows(actual),
        select_columns(expected, "cf_id", "feed", "n", "centroid", "radius"),
    )


def test_fit_clusters_continue(spark, data):
    saved = group_rows(data.rows("saved_features"), "feed")
    arrivals = group_rows(data.arrivals(), "feed")
    expected = []
    for feed in {*saved, *arrivals}:
        saved_by_id = {row["cf_id"]: row for row in saved[feed]}
        for row in SerialModel(saved[feed]).fit(arrivals[feed]).summaries:
            before = saved_by_id.get(row["cf_id"])
            expected.append(
                {
                    "feed": feed,
                    "cf_id": row["cf_id"],
                    "n": row["n"],
                    "n_added": row["n"] - (before["n"] if before else 0),
                    "radius": radius_of(row),
                    "shift": before and math.dist(mean_of(row), mean_of(before)),
                }
            )
    assert_same_rows(
        collect_rows(modelling.fit_clusters_continue(spark, data.path)), expected
    )


def test_threshold_sweep(spark, data):
    expected = []
    for channel, arrivals in group_rows(data.arrivals(), "channel").items():
        for threshold_pct in (50, 60, 70, 80, 90):
            summaries = (
                SerialModel(threshold=threshold_pct / 100).fit(arrivals).summaries
            )
            sizes = [row["n"] for row in summaries]
            squared_error = sum(row["n"] * radius_of(row) ** 2 for row in summaries)
            expected.append(
                {
                    "channel": channel,
                    "threshold_pct": threshold_pct,
                    "n_summaries": len(sizes),
                    "n_singletons": sizes.count(1),
                    "largest": max(sizes),
                    "rms_error": math.sqrt(squared_error / len(arrivals)),
                }
            )
    assert_same_rows(
        collect_rows(modelling.threshold_sweep(spark, data.path)), expected
    )


def assert_valid_merge(rows, input_id_col, merged_id_col, inputs):
    """Assert that `rows` assign `inputs` to valid merged summaries; return the summary count."""
    assert sorted(row[input_id_col] for row in rows) == sorted(inputs)
    groups = group_rows(rows, merged_id_col)
    for merged_id, members in groups.items():
        summary = added([inputs[row[input_id_col]] for row in members])
        assert merged_id == min(row[input_id_col] for row in members)
        assert len(members) == 1 or radius_of(summary) <= 0.7 + 1e-12
        assert {row["n"] for row in members} == {summary["n"]}
        assert np.allclose(
            [row["radius"] for row in members], radius_of(summary), 0, TOLERANCE
        )
    return len(groups)


def test_fit_clusters_global(spark, data):
    arrivals = data.arrivals()
    inputs = {
        row["seq"]: singleton_summary(row["seq"], row["vector"]) for row in arrivals
    }
    actual = collect_rows(modelling.fit_clusters_global(spark, data.path))
    n_summaries = assert_valid_merge(actual, "seq", "cf_id", inputs)
    assert n_summaries <= 2 * len(SerialModel().fit(arrivals).summaries)


def test_merge_feed_models(spark, data):
    inputs = {row["cf_id"]: row for row in data.rows("saved_features")}
    actual = collect_rows(modelling.merge_feed_models(spark, data.path))
    assert_same_rows(
        select_columns(actual, "cf_id", "feed"),
        select_columns(inputs.values(), "cf_id", "feed"),
    )
    serial_model = SerialModel()
    for cf_id in sorted(inputs):
        serial_model.absorb(inputs[cf_id])
    n_summaries = assert_valid_merge(actual, "cf_id", "merged_id", inputs)
    assert n_summaries <= 5 + 1.25 * len(serial_model.summaries)


def with_topics(data, rows):
    model = SerialModel(data.rows("global_features"))
    for row in rows:
        distances = model.distances(row["vector"])
        first, second = np.argsort(distances, kind="stable")[:2]
        row.update(cf_id=model.summaries[first]["cf_id"], distance=distances[first])
        row.update(second_cf_id=model.summaries[second]["cf_id"])
        row.update(margin=distances[second] - distances[first])
    return rows


def test_assign_stream(spark, data):
    actual = modelling.assign_stream(spark, data.path)
    assert_same_rows(
        collect_rows(actual),
        select_columns(with_topics(data, data.arrivals()), *actual.columns),
    )


def test_topic_volume_windows(spark, data):
    windowed = []
    for row in with_topics(data, data.arrivals()):
        timestamp = row["received_at"]
        last_start = timestamp.replace(
            hour=timestamp.hour // 6 * 6, minute=0, second=0, microsecond=0
        )
        windowed += [
            {**row, "start": last_start - timedelta(hours=offset)}
            for offset in (0, 6, 12, 18)
        ]
    expected = [
        {"window_start": start, "cf_id": cf_id}
        | {"n_arrivals": len(rows), "n_feeds": len(group_rows(rows, "feed"))}
        for (start, cf_id), rows in group_rows(windowed, "start", "cf_id").items()
    ]
    assert_same_rows(
        collect_rows(modelling.topic_volume_windows(spark, data.path)), expected
    )


def test_distance_quantiles(spark, data):
    topics = group_rows(with_topics(data, data.arrivals()), "cf_id")
    actual = collect_rows(modelling.distance_quantiles(spark, data.path))
    assert sorted(row["cf_id"] for row in actual) == sorted(topics)
    for row in actual:
        distances = sorted(arrival["distance"] for arrival in topics[row["cf_id"]])
        count = len(distances)
        assert row["n_arrivals"] == count
        for percentile in (50, 90, 99):
            low = distances[max(math.floor((percentile - 1) * count / 100), 1) - 1]
            high = distances[math.ceil((percentile + 1) * count / 100) - 1]
            assert low - TOLERANCE <= row[f"p{percentile}"] <= high + TOLERANCE


def test_topic_drift(spark, data):
    old = group_rows(with_topics(data, data.rows("saved_docs")), "feed")
    new = group_rows(with_topics(data, data.arrivals()), "feed")

    def entropy(*samples):
        probabilities = Counter()
        for rows in samples:
            for row in rows:
                probabilities[row["cf_id"]] += 1 / len(rows) / len(samples)
        return -sum(p * math.log2(p) for p in probabilities.values())

    expected = []
    for feed in {*old, *new}:
        groups = old[feed], new[feed]
        row = {"feed": feed, "n_old": len(old[feed]), "n_new": len(new[feed])}
        row.update(divergence=None, distance_change=None)
        if all(groups):
            before, after = (
                np.mean([member["distance"] for member in group]) for group in groups
            )
            row["divergence"] = entropy(*groups) - sum(map(entropy, groups)) / 2
            row["distance_change"] = after - before
        expected.append(row)
    assert_same_rows(collect_rows(modelling.topic_drift(spark, data.path)), expected)


def test_refine_centroids(spark, data):
    model = SerialModel(data.rows("global_features"))
    initial_means = model.means.copy()
    vectors = np.array([row["vector"] for row in data.rows("saved_docs")])
    for _ in range(5):
        labels = np.array([model.nearest(vector) for vector in vectors])
        for label in set(labels):
            model.means[label] = vectors[labels == label].mean(axis=0)
    expected = [
        {
            "cf_id": summary["cf_id"],
            "n_documents": int(np.sum(labels == i)),
            "centroid": model.means[i].tolist(),
            "shift": math.dist(model.means[i], initial_means[i]),
        }
        for i, summary in enumerate(model.summaries)
    ]
    assert_same_rows(
        collect_rows(modelling.refine_centroids(spark, data.path)), expected
    )


def test_assign_clusters_approx(spark, data):
    model = SerialModel(data.rows("saved_features"))
    index_by_id = {summary["cf_id"]: i for i, summary in enumerate(model.summaries)}
    vectors = {row["seq"]: row["vector"] for row in data.arrivals()}
    actual = collect_rows(modelling.assign_clusters_approx(spark, data.path))
    assert sorted(row["seq"] for row in actual) == list(vectors)
    n_within_tolerance = 0
    for row in actual:
        distances = model.distances(vectors[row["seq"]])
        assert row["distance"] == pytest.approx(
            distances[index_by_id[row["cf_id"]]], abs=TOLERANCE
        )
        n_within_tolerance += row["distance"] <= 1.05 * distances.min() + 1e-6
    assert n_within_tolerance >= 0.95 * len(actual)


def test_related_clusters(spark, data):
    model = SerialModel(data.rows("saved_features"))
    actual = collect_rows(modelling.related_clusters(spark, data.path))
    neighbours = group_rows(actual, "cf_id", "feed")
    n_hits = 0
    for summary, mean in zip(model.summaries, model.means):
        cross_feed_distances = {
            (other["cf_id"], other["feed"]): distance
            for other, distance in zip(model.summaries, model.distances(mean))
            if other["feed"] != summary["feed"]
        }
        nearest = sorted(cross_feed_distances.values())[:5]
        rows = neighbours[summary["cf_id"], summary["feed"]]
        rows.sort(key=lambda row: (row["distance"], row["other_cf_id"]))
        assert [row["place"] for row in rows] == list(range(1, len(nearest) + 1))
        assert len(group_rows(rows, "other_cf_id")) == len(rows)
        for row in rows:
            exact_distance = cross_feed_distances[row["other_cf_id"], row["other_feed"]]
            assert row["distance"] == pytest.approx(exact_distance, abs=TOLERANCE)
            n_hits += exact_distance <= nearest[-1] + 1e-6
    assert n_hits >= 0.9 * len(actual)


def test_group_related_summaries(spark, data):
    expected = []
    for rows in group_rows(data.rows("saved_features"), "feed").values():
        ids, sums = [row["cf_id"] for row in rows], np.array(
            [row["linear_sum"] for row in rows]
        )
        unit_vectors = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        roots = connected_components(
            ids,
            [
                (ids[a], ids[b])
                for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= 0.5)
            ],
        )
        labelled_rows = [{**row, "group_id": roots[row["cf_id"]]} for row in rows]
        for group in group_rows(labelled_rows, "group_id").values():
            sizes = {
                "n_summaries": len(group),
                "n_vectors": sum(row["n"] for row in group),
            }
            expected += [
                {**row, **sizes}
                for row in select_columns(group, "cf_id", "feed", "group_id")
            ]
    assert_same_rows(
        collect_rows(modelling.group_related_summaries(spark, data.path)), expected
    )


def test_macro_topics(spark, data):
    summaries = {row["cf_id"]: row for row in data.rows("saved_features")}
    actual = collect_rows(modelling.macro_topics(spark, data.path))
    assert_same_rows(
        select_columns(actual, "cf_id", "feed"),
        select_columns(summaries.values(), "cf_id", "feed"),
    )
    centroids = {}
    for theme_id, rows in group_rows(actual, "theme_id").items():
        assert theme_id == min(row["cf_id"] for row in rows)
        centroids[theme_id] = mean_of(added([summaries[row["cf_id"]] for row in rows]))
    assert len(centroids) == min(
        20, len({tuple(mean_of(row)) for row in summaries.values()})
    )

    global_centroid = mean_of(added(list(summaries.values())))
    cost = single_cluster_cost = n_nearest = 0
    for row in actual:
        point, weight = mean_of(summaries[row["cf_id"]]), summaries[row["cf_id"]]["n"]
        assigned_distance = math.dist(point, centroids[row["theme_id"]])
        assert row["distance"] == pytest.approx(assigned_distance, abs=TOLERANCE)
        cost += weight * assigned_distance**2
        single_cluster_cost += weight * math.dist(point, global_centroid) ** 2
        n_nearest += assigned_distance <= min(
            math.dist(point, mean) for mean in centroids.values()
        )
    assert cost <= 0.72 * single_cluster_cost
    assert n_nearest >= 0.95 * len(actual)
