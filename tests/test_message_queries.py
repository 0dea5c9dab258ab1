"""Tests for text cleaning, publishing, embedding and counting queries against plain Python."""

from collections import Counter
from contextlib import suppress
from operator import itemgetter

import pytest

from tests.support.brute_force import extract_authored_text, bigram_counts
from tests.support.compare import (
    assert_one_to_one,
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    drop_columns,
)
from topictide.operators.corpus import TRAIN_CATEGORIES
from topictide.plans import intake, producer


def assert_published(rows, key_col, texts):
    truncated = {key: text[:140].replace("\n", " ") for key, text in texts.items()}
    expected = [
        {key_col: key, "text": body, "data": body.encode()}
        for key, body in truncated.items()
    ]
    assert_same_rows(drop_columns(rows, "uuid"), expected)
    assert_one_to_one(rows, "uuid", key_col)


def test_strip_boilerplate(spark, data):
    expected = [
        {
            "post_id": post["post_id"],
            "text": post["text"] and extract_authored_text(post["text"]),
        }
        for post in data.rows("posts")
    ]
    assert_same_rows(
        collect_rows(producer.strip_boilerplate(spark, data.path)), expected
    )


def test_publish_corpus(spark, data):
    texts = {
        post["post_id"]: extract_authored_text(post["text"] or "")
        for post in data.rows("posts")
        if post["split_name"] == "train" and post["category"] in TRAIN_CATEGORIES
    }
    assert_published(
        collect_rows(producer.publish_corpus(spark, data.path)), "post_id", texts
    )


def test_publish_stream_uses_assigned_ids(spark, data):
    published = collect_rows(producer.publish_stream(spark, data.path))
    texts = {row["doc_id"]: row["text"] or "" for row in data.rows("documents")}
    assert_published(published, "doc_id", texts)
    assigned = collect_rows(producer.assign_document_ids(spark, data.path))
    assert_same_rows(assigned, drop_columns(published, "text", "data"))


def test_publish_shared_topic(spark, data):
    actual = sorted(
        collect_rows(producer.publish_shared_topic(spark, data.path)),
        key=itemgetter("seq"),
    )
    metadata = {"origin": "documents", "feed": "documents", "channel": "documents"}
    arrivals = data.rows("embedded_docs")
    expected = [
        {**row, "origin": "arrivals", "source_id": row["seq"]} for row in arrivals
    ]
    expected += [
        {**row, **metadata, "source_id": row["doc_id"]}
        for row in data.rows("documents")
    ]
    expected.sort(key=itemgetter("origin", "source_id"))
    uuid_counts = Counter(row["uuid"] for row in actual)
    for row, source in zip(actual, expected, strict=True):
        text = (source["text"] or "")[:140].replace("\n", " ")
        assert (row["text"], row["data"]) == (text, text.encode())
        assert all(row[column] == source[column] for column in (*metadata, "source_id"))
        assert (
            row["uuid"] == source["uuid"]
            if "uuid" in source
            else uuid_counts[row["uuid"]] == 1
        )
        assert None not in row.values() and row["publish_time"] <= row["received_at"]
    assert (
        len(group_rows(actual, "seq"))
        == len(group_rows(actual, "message_id"))
        == len(actual)
    )
    assert sorted(actual, key=itemgetter("received_at")) == actual


def test_republish_quarantine(spark, data):
    valid, expected = data.decoded(), []
    latest_seq = {(row["feed"], row["uuid"]): row["seq"] for row in valid}
    deliveries = group_rows(
        sorted(data.rows("messages"), key=itemgetter("seq")), "message_id"
    )
    for message_id in deliveries.keys() - group_rows(valid, "message_id").keys():
        first = deliveries[message_id][0]
        uuid, text = map((first["attributes"] or {}).get, ("uuid", "text"))
        if text is None and first["data"] is not None:
            with suppress(UnicodeDecodeError):
                text = first["data"].decode()
        recovery = {"outcome": "lost", "uuid": None, "new_uuid": False, "text": None}
        if latest_seq.get((first["feed"], uuid), first["seq"]) > first["seq"]:
            recovery["outcome"] = "superseded"
        elif text is not None:
            recovery.update(outcome="republished", uuid=uuid, new_uuid=uuid is None)
            recovery["text"] = text.replace("\n", " ")
        expected.append({**first, **recovery})

    result_df = producer.republish_quarantine(spark, data.path)
    actual = collect_rows(result_df)
    uuid_counts = Counter(row["uuid"] for row in actual + valid)
    for row in group_rows(actual, "new_uuid")[True]:
        assert row["uuid"] and uuid_counts[row["uuid"]] == 1
        row["uuid"] = None
    assert_same_rows(actual, select_columns(expected, *result_df.columns))


def test_embed_text(spark, data):
    expected = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        | {"embedding": None if row["text"] is None else bigram_counts(row["text"])}
        for row in data.rows("documents")
    ]
    assert_same_rows(collect_rows(intake.embed_text(spark, data.path)), expected)


def test_approx_state_growth(spark, data):
    actual = group_rows(
        collect_rows(intake.approx_state_growth(spark, data.path)), "feed", "day"
    )
    deliveries = [{**row, "day": row["received_at"].date()} for row in data.decoded()]
    assert actual.keys() == group_rows(deliveries, "feed", "day").keys()
    for feed, rows in group_rows(deliveries, "feed").items():
        cumulative_uuids = set()
        for day, daily_rows in group_rows(rows, "day").items():
            daily_uuids = {row["uuid"] for row in daily_rows}
            cumulative_uuids |= daily_uuids
            (row,) = actual[feed, day]
            assert row["n_deliveries"] == len(daily_rows)
            assert row["documents_today"] == pytest.approx(len(daily_uuids), rel=0.05)
            assert row["documents_so_far"] == pytest.approx(
                len(cumulative_uuids), rel=0.05
            )
