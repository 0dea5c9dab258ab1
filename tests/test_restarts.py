"""Tests that micro-batching, restarts and replays give the same output as an uninterrupted run."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.support.brute_force import expected_member_rows
from tests.support.compare import assert_same_rows, group_rows, collect_rows
from tests.support.folders import append_stream_file, delete_last_commit
from topictide.encoders import BigramEncoder
from topictide.operators.embedding import normalize_embeddings, vectorize_messages
from topictide.operators.groups import stack
from topictide.operators.validity import filter_valid, filter_invalid
from topictide.sources.commits import list_partition_numbers
from topictide.sources.tables import (
    DIMENSION,
    SCHEMAS,
    read_table,
    stream_parquet,
    stream_table,
)
from topictide.streaming import corpus_wide, delivery, keyed, monitors
from topictide.streaming.corpus_wide import CorpusClustering
from topictide.streaming.routing import LargeKeyRegistry
from topictide.streaming.sinks import RunningJob, Sink, append_stream


def run_with_restart(spark, folder, table, rows, start):
    """Process a third of the rows, delete the checkpoint commit, then add the rest and restart."""
    source = str(folder / "source")
    sink = Sink(str(folder / "target"))
    batch_size = len(rows) // 3
    append_stream_file(source, table, rows[:batch_size])
    start(stream_parquet(spark, source, SCHEMAS[table], 1), sink).result()
    delete_last_commit(f"{sink.target}/_checkpoint")
    append_stream_file(source, table, rows[batch_size : 2 * batch_size])
    append_stream_file(source, table, rows[2 * batch_size :])
    return start(stream_parquet(spark, source, SCHEMAS[table], 1), sink).result()


def read_rows_by_seq(tables, table):
    return sorted(tables.rows(table), key=lambda row: row.get("seq", 0))


def vectors(stream):
    return normalize_embeddings(stream, DIMENSION)


def publish(stream, sink, _):
    job = delivery.publish_stream(stream, sink, "documents", "doc_id")
    # The topic assigns offsets and timestamps, so they depend on when each batch was published.
    metadata_cols = ("seq", "message_id", "publish_time", "received_at")
    return RunningJob(job.query, lambda: job.read().drop(*metadata_cols))


def tag(stream, sink, model):
    return monitors.tag_arrivals(filter_valid(vectors(stream)), model, sink)


def alert(stream, sink, model):
    return monitors.alert_on_novelty(
        filter_valid(vectors(stream)), model, ["feed"], sink
    )


def count_topics(stream, sink, _):
    return monitors.monitor_topic_volume(
        stream.withColumn("cf_id", length("uuid")), sink
    )


def cluster(stream, sink, _):
    return keyed.cluster_stream(vectors(stream), sink, ["channel"])


@pytest.mark.parametrize(
    ("table", "start"),
    [
        ("messages", append_stream),
        ("messages", delivery.drop_redeliveries),
        ("messages", monitors.watch_throughput),
        ("update_log", delivery.write_updates),
        ("update_log", delivery.maintain_membership),
        ("update_log", monitors.watch_bursts),
    ],
)
def test_simple_job_output_is_unchanged_by_restart(
    spark, invented, tmp_path, table, start
):
    assert_same_output_after_restart(spark, invented, tmp_path, table, start)


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("documents", publish),
        *(("embedded_docs", job) for job in (tag, alert, count_topics, cluster)),
    ],
)
def test_configured_job_output_is_unchanged_by_restart(
    spark, invented, tmp_path, table, job
):
    model = read_table(spark, invented.path, "saved_features")
    assert_same_output_after_restart(
        spark, invented, tmp_path, table, lambda stream, sink: job(stream, sink, model)
    )


def assert_same_output_after_restart(spark, tables, folder, table, start):
    baseline = start(
        stream_table(spark, tables.path, table), Sink(str(folder / "unbroken"))
    )
    restarted = run_with_restart(
        spark, folder, table, read_rows_by_seq(tables, table), start
    )
    expected = collect_rows(baseline.result())
    assert expected
    assert_same_rows(collect_rows(restarted), expected)


@pytest.mark.parametrize("outgrows", [False, True])
def test_keyed_consumer_preserves_documents_and_quarantine_across_restart(
    spark, invented, tmp_path, limits, outgrows
):
    def start(stream, sink):
        return keyed.cluster_texts(stream, sink, BigramEncoder())

    messages = read_rows_by_seq(invented, "messages")
    if outgrows:
        # This limit moves the largest channel out of the state store in the second of three batches.
        channels = group_rows(messages[: len(messages) // 2], "channel")
        limits(taskRows=4 * max(map(len, channels.values())))
    updates = run_with_restart(spark, tmp_path, "messages", messages, start)
    target = str(tmp_path / "target")
    assert (
        list_partition_numbers(spark, f"{target}/large_keys/arrivals/batch")
        == [1, 2] * outgrows
    )
    assert (
        bool(list_partition_numbers(spark, f"{target}/large_keys/snapshots/*/before"))
        == outgrows
    )
    delete_last_commit(f"{target}/_checkpoint")
    source = stream_parquet(spark, str(tmp_path / "source"), SCHEMAS["messages"], 1)
    assert_same_rows(
        collect_rows(start(source, Sink(target)).result()), collect_rows(updates)
    )

    vectorized = vectorize_messages(
        read_table(spark, invented.path, "messages"), BigramEncoder()
    )
    assert_same_rows(
        collect_rows(updates),
        collect_rows(keyed.compute_cluster_updates(vectorized, ["channel"])),
    )
    for row in updates.collect():
        prefix = "New cluster: " if row.updates == 1 else "Update:      "
        assert row.heading == prefix + row.cluster_id

    quarantine = collect_rows(spark.read.parquet(f"{target}/quarantine").drop("batch"))
    assert {row["status"] for row in quarantine} == {"no_text", "no_uuid", "zero"}
    assert_same_rows(quarantine, collect_rows(filter_invalid(vectorized)))

    documents = keyed.read_update_documents(updates, target, ["channel"])
    members = documents.select("channel", "seq", "updates", "uuid", "first_seq", "text")
    assert_same_rows(
        collect_rows(members), list(expected_member_rows(invented.decoded()))
    )


def create_consumer(spark, folder, **options):
    return CorpusClustering(spark, f"{folder}/state", Sink(f"{folder}/feed"), **options)


def test_daily_steps_handle_split_days_and_failed_state_and_feed_writes(
    spark, invented, tmp_path, monkeypatch
):
    baseline = create_consumer(spark, tmp_path / "unbroken", daily=True)
    baseline.run(vectors(stream_table(spark, invented.path, "embedded_docs")))

    source = str(tmp_path / "source")
    rows = read_rows_by_seq(invented, "embedded_docs")
    for offset in range(0, len(rows), 60):
        append_stream_file(source, "embedded_docs", rows[offset : offset + 60])
    stream = vectors(stream_parquet(spark, source, SCHEMAS["embedded_docs"], 1))
    consumer = create_consumer(spark, tmp_path / "stopped", daily=True)

    def fail_write(*_):
        raise RuntimeError("stopped midway")

    for function_name in ("write_table", "commit_table"):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped midway"
        ):
            patch.setattr(corpus_wide, function_name, fail_write)
            consumer.run(stream)
    consumer.run(stream)
    delete_last_commit(f"{consumer.sink.target}/_checkpoint")
    consumer.run(stream)

    assert_same_rows(collect_rows(consumer.updates()), collect_rows(baseline.updates()))
    assert_same_rows(
        collect_rows(consumer.documents()), collect_rows(baseline.documents())
    )
    n_fitted = consumer.state_table("summaries").agg(F.sum("n")).first()[0]
    assert n_fitted == len(invented.arrivals())
    assert (
        spark.read.parquet(f"{consumer.sink.target}/quarantine").count()
        == len(rows) - n_fitted
    )


def test_backlog_commits_each_day_and_resumes_from_failed_day(
    spark, invented, tmp_path, monkeypatch
):
    consumer = create_consumer(spark, tmp_path, daily=True)
    original_fit = corpus_wide.fit_global
    calls = []

    def fail_on_second_day(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped midway")
        return original_fit(*args)

    monkeypatch.setattr(corpus_wide, "fit_global", fail_on_second_day)
    stream = vectors(stream_table(spark, invented.path, "embedded_docs"))
    with pytest.raises(Exception, match="stopped midway"):
        consumer.run(stream)
    (first_day,) = consumer.steps()
    assert {row.step for row in consumer.updates().collect()} == {first_day}
    consumer.run(stream)
    assert (len(calls), len(consumer.steps())) == (4, 3)


def test_running_stream_reroutes_key_once_registered_as_large(spark, tmp_path, limits):
    limits(taskRows=4)
    backlog = spark.createDataFrame([("large",), ("large",), ("small",)], "feed string")
    registry = LargeKeyRegistry(f"{tmp_path}/keys", ["feed"], backlog)
    source = tmp_path / "source"
    large_keys_per_batch = []
    for _ in range(2):
        append_stream_file(
            source,
            "embedded_docs",
            [{"feed": feed} for feed in ("large", "small", None)],
        )
    small, large = registry.split(stream_parquet(spark, str(source), "feed string", 1))

    def process_batch(batch, batch_id):
        large_keys_per_batch.append({row.feed for row in batch.collect() if row.large})
        registry.add(batch.filter("feed IS NULL"), batch_id)

    routed = stack(small, large.withColumn("large", lit(True)))
    Sink(str(tmp_path)).start(
        routed.writeStream.foreachBatch(process_batch)
    ).awaitTermination()
    assert large_keys_per_batch == [{"large"}, {"large", None}]


@pytest.mark.parametrize("daily", [False, True])
def test_late_rows_are_processed_in_next_step(spark, invented, tmp_path, daily):
    source = str(tmp_path / "source")
    consumer = create_consumer(spark, tmp_path, daily=daily)
    first = invented.arrivals()[0]
    late = {
        "seq": first["seq"] + 1,
        "received_at": first["received_at"] - timedelta(days=3),
    }
    for row in (first, {**first, **late, "uuid": "latecomer"}):
        append_stream_file(source, "embedded_docs", [row])
        consumer.run(vectors(stream_parquet(spark, source, SCHEMAS["embedded_docs"])))
    emitted = (
        consumer.updates()
        .orderBy("step", "first_seq")
        .select("updates", "uuid")
        .collect()
    )
    assert list(map(tuple, emitted)) == [
        (1, first["uuid"]),
        (2, first["uuid"]),
        (2, "latecomer"),
    ]
