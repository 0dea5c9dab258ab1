"""End-to-end tests for this library's topic producers and consumers, using synthetic text."""

import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import collect_rows
from tests.support.folders import append_stream_file
from topictide.cli import main
from topictide.jobs.republish import republish_quarantine
from topictide.operators.messages import texts_to_messages
from topictide.sources.commits import read_latest_version
from topictide.sources.topics import (
    read_messages,
    read_published_messages,
    write_messages,
)
from topictide.streaming import delivery, monitors
from topictide.streaming.corpus_wide import read_feed
from topictide.streaming.sinks import Sink

TEXTS = ["first draft", "first edit", "one post", "other post"]


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """Publish a document, its edit and two corpora that share a post id, sending some twice."""
    folder = str(tmp_path_factory.mktemp("topic"))
    edits = [(1, "a", TEXTS[0]), (2, "a", TEXTS[1])]
    versions = spark.createDataFrame(edits, "id long, uuid string, text string")
    corpus_x, corpus_y = (
        spark.range(1, 2).withColumn("text", lit(text)) for text in TEXTS[2:]
    )
    wiki_batches = [(versions.filter("id = 1"), "wiki"), (versions, "wiki")]
    for df, origin in [
        *wiki_batches,
        (corpus_x, "x"),
        (corpus_y, "y"),
        (corpus_x, "x"),
    ]:
        write_messages(texts_to_messages(df, origin, "id"), folder, origin)
    return folder


def test_edits_are_published_and_reruns_are_deduplicated(spark, topic):
    published = collect_rows(
        read_published_messages(spark, topic)
        .orderBy("seq")
        .select("*", "attributes.text")
    )
    assert [row["text"] for row in published] == TEXTS
    assert [row["channel"] for row in published] == ["wiki", "wiki", "x", "y"]
    assert not any(None in row.values() for row in published)


def test_monitors_receive_every_published_message(spark, topic, tmp_path):
    dedup_job = delivery.drop_redeliveries(
        read_messages(spark, topic), Sink(f"{tmp_path}/firsts")
    )
    assert dedup_job.result().count() == len(TEXTS)
    throughput_job = monitors.watch_throughput(
        read_messages(spark, topic), Sink(f"{tmp_path}/hours")
    )
    assert {row.feed for row in throughput_job.result().collect()} == {"wiki", "x", "y"}


def test_consumers_distinguish_documents_by_origin(spark, topic, tmp_path):
    main(["consume", topic, f"{tmp_path}/whole", "--state", f"{tmp_path}/state"], spark)
    feed = read_feed(spark, f"{tmp_path}/whole").collect()
    assert sorted(row.text for row in feed) == TEXTS[1:]
    main(["consume-by-key", topic, f"{tmp_path}/keyed"], spark)
    updates = spark.read.parquet(f"{tmp_path}/keyed/updates").collect()
    assert {row.channel for row in updates} == {"wiki", "x", "y"}


def test_messages_without_id_are_quarantined_not_deduplicated(spark, tmp_path):
    append_stream_file(
        tmp_path / "topic",
        "messages",
        [{"seq": 1}, {"seq": 2}, {"seq": 3, "message_id": 7}],
    )
    messages = read_messages(spark, f"{tmp_path}/topic")
    assert (
        delivery.drop_redeliveries(messages, Sink(f"{tmp_path}/firsts"))
        .result()
        .count()
        == 1
    )
    assert spark.read.parquet(f"{tmp_path}/firsts-quarantine").count() == 2


def test_republish_is_idempotent_and_retains_unrepaired_messages(spark, tmp_path):
    # These messages are deliberately corrupted for the test.
    contents = [
        ({"uuid": "a"}, b"overtaken"),
        ({"uuid": "a", "text": "valid"}, None),
        (None, b"from\npayload"),
        ({"uuid": "b"}, b"\xff"),
        ({"uuid": "a"}, b""),
    ]
    rows = [
        {"seq": seq, "message_id": -seq, "feed": "f", "channel": "c"}
        | {"attributes": attributes, "data": data}
        for seq, (attributes, data) in enumerate(contents)
    ]
    append_stream_file(tmp_path / "source", "messages", rows)
    messages = read_published_messages(spark, f"{tmp_path}/source")
    repair_topic = f"{tmp_path}/repairs"
    for _ in range(2):
        republish_quarantine(messages, repair_topic, f"{tmp_path}/rest")
    published = read_published_messages(spark, repair_topic).orderBy("seq")
    actual = published.select(
        "channel", "attributes.text", col("attributes.uuid") == "a"
    )
    assert actual.collect() == [("c", "from payload", False), ("c", "", True)]
    unrepaired = (
        read_latest_version(spark, f"{tmp_path}/rest")
        .orderBy("seq")
        .select("outcome", "data")
    )
    assert unrepaired.collect() == [("superseded", b"overtaken"), ("lost", b"\xff")]
