"""End-to-end tests that check consumer queries against a brute-force replay or invariants."""

from collections import Counter

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import (
    ClusterRegistry,
    SerialModel,
    assign_documents,
    replay,
    embed_text,
)
from tests.support.compare import (
    assert_one_to_one,
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    drop_columns,
)
from topictide.operators.corpus import TRAIN_CATEGORIES
from topictide.plans import consumers


def emissions(arrivals, key_col, step_col="seq", tie=0.0):
    return [
        {**row, key_col: key, step_col: row["step"], "born": row["id"][0]}
        for key, rows in group_rows(arrivals, key_col).items()
        for row in replay(rows, step_col, tie)
    ]


def assert_same_feed(actual, expected, key_col, step_col):
    columns = [name for name in actual[0] if name != "cluster_id"]
    assert_same_rows(
        drop_columns(actual, "cluster_id"), select_columns(expected, *columns)
    )
    expected_ids = {
        (row[key_col], row[step_col], row["first_uuid"]): row["id"] for row in expected
    }
    joined = [
        {**row, "id": expected_ids[row[key_col], row[step_col], row["first_uuid"]]}
        for row in actual
    ]
    assert_one_to_one(joined, "cluster_id", key_col, "id")


def with_day(arrivals):
    return [{**row, "day": row["received_at"].date()} for row in arrivals]


@pytest.mark.also_split
def test_cluster_texts(spark, data):
    embedded = [{**row, "vector": embed_text(row["text"])} for row in data.decoded()]
    arrivals = [row for row in embedded if row["vector"] is not None]
    actual = collect_rows(consumers.cluster_texts(spark, data.path))
    assert_same_feed(actual, emissions(arrivals, "channel", tie=1e-9), "channel", "seq")


def test_latest_update_documents(spark, data):
    expected = []
    for rows in group_rows(
        brute_force.expected_member_rows(data.decoded()), "channel"
    ).values():
        rows_by_seq = group_rows(rows, "seq")
        expected += rows_by_seq[max(rows_by_seq)]
    actual = collect_rows(consumers.latest_update_documents(spark, data.path))
    assert_same_rows(drop_columns(actual, "heading"), expected)


@pytest.mark.also_split
def test_cluster_stream(spark, data):
    actual = consumers.cluster_stream(spark, data.path).withColumnRenamed(
        "born_seq", "born"
    )
    assert_same_feed(
        collect_rows(actual), emissions(data.arrivals(), "channel"), "channel", "seq"
    )


@pytest.mark.also_split
def test_cluster_stream_by_feed(spark, data):
    actual = consumers.cluster_stream_by_feed(spark, data.path)
    actual = collect_rows(actual.withColumnRenamed("born_seq", "born"))
    assert_same_feed(actual, emissions(data.arrivals(), "feed"), "feed", "seq")


@pytest.mark.also_split
def test_backfill_daily_updates(spark, data):
    actual = consumers.backfill_daily_updates(spark, data.path).withColumnRenamed(
        "born_on", "born"
    )
    expected = emissions(with_day(data.arrivals()), "feed", "day")
    assert_same_feed(collect_rows(actual), expected, "feed", "day")


@pytest.mark.also_split
def test_cluster_documents_by_source(spark, data):
    expected = []
    for rows in group_rows(data.rows("documents"), "source").values():
        for row in rows:
            row["vector"] = embed_text(
                row["text"] and row["text"][:140].replace("\n", " ")
            )
        valid_rows = [row for row in rows if row["vector"] is not None]
        model = SerialModel(tie=1e-9).fit(valid_rows, "doc_id")
        assignments = {row["doc_id"]: model.cf_id(row["vector"]) for row in valid_rows}
        cluster_sizes = Counter(assignments.values())
        for row in rows:
            cf_id = assignments.get(row["doc_id"])
            expected.append(
                {**row, "cf_id": cf_id, "n_documents": cluster_sizes.get(cf_id)}
            )
    actual = consumers.cluster_documents_by_source(spark, data.path)
    assert_same_rows(collect_rows(actual), select_columns(expected, *actual.columns))


def expected_document_assignments(feed, model, vectors, registry):
    return [
        {
            "feed": feed,
            "uuid": uuid,
            "cf_id": cluster["label"],
            "inherited_id": cluster["id"] if isinstance(cluster["id"], str) else None,
            "updates": cluster["updates"],
        }
        for cluster in registry.step(0, assign_documents(model, vectors))
        for uuid in cluster["uuids"]
    ]


def assert_valid_ids(rows, data):
    assert_one_to_one(rows, "cluster_id", "feed", "cf_id")
    saved_ids = {entry["cluster_id"] for entry in data.rows("saved_registry")}
    for row in rows:
        assert row["inherited_id"] == (
            row["cluster_id"] if row["cluster_id"] in saved_ids else None
        )


@pytest.mark.also_split
def test_resume_saved_state(spark, data):
    documents, features, registry_entries = (
        group_rows(data.rows(f"saved_{name}"), "feed")
        for name in ("docs", "features", "registry")
    )
    arrivals = group_rows(data.arrivals(), "feed")
    expected = []
    for feed in {*features, *arrivals}:
        model = SerialModel(features[feed]).fit(arrivals[feed])
        vectors = {
            row["uuid"]: row["vector"] for row in documents[feed] + arrivals[feed]
        }
        registry = ClusterRegistry(
            registry_entries[feed],
            {row["uuid"]: row["cluster_id"] for row in documents[feed]},
        )
        expected += expected_document_assignments(feed, model, vectors, registry)
    actual = collect_rows(consumers.resume_saved_state(spark, data.path))
    assert_same_rows(drop_columns(actual, "cluster_id"), expected)
    assert_valid_ids(actual, data)


@pytest.mark.also_split
def test_reembed_saved_docs(spark, data):
    actual = collect_rows(consumers.reembed_saved_docs(spark, data.path))
    vectors = {(row["feed"], row["uuid"]): row["vector"] for row in actual}
    saved_docs = data.rows("saved_docs")
    reembedded_docs = [
        {**row, "vector": vectors[row["feed"], row["uuid"]]} for row in saved_docs
    ]
    assert_unit_vector_per_text(reembedded_docs)

    registry_entries = group_rows(data.rows("saved_registry"), "feed")
    expected = []
    for feed, rows in group_rows(reembedded_docs, "feed").items():
        model = SerialModel(tie=1e-13).fit(rows, "first_seq")
        vectors_by_uuid = {row["uuid"]: row["vector"] for row in rows}
        expected += expected_document_assignments(
            feed, model, vectors_by_uuid, ClusterRegistry(registry_entries[feed])
        )
    assert_same_rows(
        drop_columns(actual, "cluster_id", "vector"), drop_columns(expected, "updates")
    )
    assert_valid_ids(actual, data)


def test_expire_saved_state(spark, data):
    first_seqs = [row["first_seq"] for row in data.rows("saved_docs")]
    retained_assignments = {
        (row["feed"], row["uuid"]): row["cluster_id"]
        for row in data.rows("saved_docs")
        if 2 * row["first_seq"] >= min(first_seqs) + max(first_seqs)
    }
    entries = data.rows("saved_registry")
    for entry in entries:
        remaining = [
            uuid
            for uuid in entry["members"]
            if (entry["feed"], uuid) in retained_assignments
        ]
        num_assigned = sum(
            retained_assignments[entry["feed"], uuid] == entry["cluster_id"]
            for uuid in remaining
        )
        entry.update(
            n_removed=len(entry["members"]) - len(remaining), members=remaining
        )
        entry.update(
            left=tuple(remaining), claim=(-num_assigned, entry["stored_order"])
        )
    for (_, remaining), candidates in group_rows(entries, "feed", "left").items():
        for rank, entry in enumerate(
            sorted(candidates, key=lambda entry: entry["claim"])
        ):
            entry["outcome"] = (
                "emptied" if not remaining else "superseded" if rank else "kept"
            )
    actual = consumers.expire_saved_state(spark, data.path)
    assert_same_rows(collect_rows(actual), select_columns(entries, *actual.columns))


def assert_unit_vector_per_text(rows):
    assert np.allclose(np.linalg.norm([row["vector"] for row in rows], axis=1), 1)
    for duplicates in group_rows(rows, "text").values():
        assert all(row["vector"] == duplicates[0]["vector"] for row in duplicates)


@pytest.mark.also_split
def test_cluster_texts_global(spark, data):
    actual = collect_rows(consumers.cluster_texts_global(spark, data.path))
    messages = data.decoded()
    expected = [
        {
            "uuid": uuid,
            "first_seq": rows[0]["seq"],
            "text": rows[-1]["text"],
            "updates": 1,
        }
        for uuid, rows in group_rows(messages, "uuid").items()
    ]
    assert_same_rows(select_columns(actual, *expected[0]), expected)
    assert_unit_vector_per_text(actual)
    keyed_rows = [{**row, "centroid": tuple(row["centroid"])} for row in actual]
    assert_one_to_one(keyed_rows, "cluster_id", "centroid")

    centroids = np.array(list(group_rows(keyed_rows, "centroid")))
    for row in actual:
        assigned_distance = np.linalg.norm(np.subtract(row["vector"], row["centroid"]))
        assert (
            assigned_distance
            <= np.linalg.norm(centroids - row["vector"], axis=1).min() + 1e-9
        )
    embedded = [{**row, "vector": embed_text(row["text"])} for row in messages]
    serial_model = SerialModel().fit(
        [row for row in embedded if row["vector"] is not None]
    )
    assert len(centroids) <= 2 * len(serial_model.summaries)


@pytest.mark.also_split
def test_cluster_stream_global(spark, data):
    assert_valid_daily_feed(
        collect_rows(consumers.cluster_stream_global(spark, data.path)), data
    )


def test_announce_global_updates(spark, invented):
    actual = collect_rows(consumers.announce_global_updates(spark, invented.path))
    assert_valid_daily_feed(actual, invented)
    for (day, cluster_id), rows in group_rows(actual, "day", "cluster_id").items():
        arrivals_to_date = [
            row for row in with_day(invented.arrivals()) if row["day"] <= day
        ]
        versions = group_rows(arrivals_to_date, "uuid")
        rows.sort(key=lambda row: versions[row["uuid"]][0]["seq"])
        heading = ("Update:" if rows[0]["updates"] > 1 else "New cluster:").ljust(
            13
        ) + cluster_id
        for position, row in enumerate(rows, 1):
            expected = position, heading, versions[row["uuid"]][-1]["text"]
            assert (row["place"], row["heading"], row["text"]) == expected


def assert_valid_daily_feed(feed_rows, data):
    updates_by_day = group_rows(feed_rows, "day")
    arrivals_by_day = group_rows(with_day(data.arrivals()), "day")
    assert set(updates_by_day) <= set(arrivals_by_day)

    registry = {}
    update_counts = Counter()
    assignments = {}
    seen_uuids = set()
    for day in sorted(arrivals_by_day):
        seen_uuids |= {row["uuid"] for row in arrivals_by_day[day]}
        assert len(group_rows(updates_by_day[day], "uuid")) == len(updates_by_day[day])
        previous_registry = dict(registry)
        for cluster_id, rows in group_rows(updates_by_day[day], "cluster_id").items():
            registry[cluster_id] = members = {row["uuid"] for row in rows}
            subset_ids = [
                old_id
                for old_id, old_members in previous_registry.items()
                if old_members <= members
            ]
            assert (
                cluster_id in subset_ids
                if cluster_id in previous_registry
                else not subset_ids
            )
            update_counts[cluster_id] += 1
            assert {row["updates"] for row in rows} == {update_counts[cluster_id]}
            assert any(assignments.get(uuid) != cluster_id for uuid in members)
            assignments.update(dict.fromkeys(members, cluster_id))
        assert set(assignments) == seen_uuids
    assert len(set(assignments.values())) <= 2 * len(
        SerialModel().fit(data.arrivals()).summaries
    )


@pytest.mark.also_split
def test_corpus_to_clusters(spark, data):
    actual = collect_rows(consumers.corpus_to_clusters(spark, data.path))
    posts = {
        post["post_id"]: post
        for post in data.rows("posts")
        if post["split_name"] == "train" and post["category"] in TRAIN_CATEGORIES
    }
    expected_labels = select_columns(posts.values(), "post_id", "category")
    assert_same_rows(select_columns(actual, "post_id", "category"), expected_labels)
    for row in actual:
        row["text"] = brute_force.extract_authored_text(
            posts[row["post_id"]]["text"] or ""
        )[:140]
    assert len(group_rows(actual, "text", "cluster_id")) == len(
        group_rows(actual, "text")
    )

    def count_top_category(rows):
        return max(map(len, group_rows(rows, "category").values()))

    clusters = group_rows(actual, "cluster_id").values()
    assert all(row["n_documents"] == len(rows) for rows in clusters for row in rows)
    if len(actual) >= 80:
        assert len(clusters) <= len(actual) / 4
        assert sum(map(count_top_category, clusters)) - count_top_category(
            actual
        ) >= 0.2 * len(actual)
