"""Tests for corpus I/O, Kafka records, atomic commits and the shared checkpoint directory."""

import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array_prepend, assert_true, col, lit, struct

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.invented import EDGE_CASE_POSTS
from topictide.session import (
    releasing_stages,
    run_concurrently,
    get_shared_folder,
    stage,
)
from topictide.sources import commits, topics
from topictide.sources.corpus import (
    MALFORMED_RECORD_COLUMN,
    CorpusLayout,
    load_corpus,
    save_corpus,
)
from topictide.sources.tables import SCHEMAS


@pytest.mark.parametrize("file_format", ["json", "csv", "parquet"])
def test_corpus_round_trips_through_files(spark, tmp_path, file_format):
    rng, special_chars = random.Random(0), '\r\n",\\ \t#a\ufeff\u2028\x00'
    generated = [
        "".join(rng.choices(special_chars, k=rng.randrange(6))) for _ in range(2000)
    ]
    texts = EDGE_CASE_POSTS + generated
    rows = [
        (i, rng.choice(texts), rng.choice(texts), text) for i, text in enumerate(texts)
    ]
    posts = spark.createDataFrame(rows, SCHEMAS["posts"])
    folder = str(tmp_path / "corpus")
    save_corpus(posts, folder, file_format)
    assert_same_rows(
        collect_rows(load_corpus(spark, folder, file_format)), collect_rows(posts)
    )


# The second record of each file is deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("json", '{"id": 1, "body": "fine"}\n{"id": 2, "body": broken\n'),
        ("csv", "id,body\n1,fine\ntwo,broken\n"),
        ("csv", "id,body\n1,fine\n2,broken,extra\n"),
    ],
)
def test_malformed_record_is_reported(spark, tmp_path, file_format, content):
    path = tmp_path / "corpus"
    path.write_text(content)
    layout = CorpusLayout("id int, body string", "id", None, None, "body")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_corpus(spark, str(path), file_format, layout).collect()
    valid, malformed = load_corpus(
        spark, str(path), file_format, layout, strict=False
    ).collect()
    assert tuple(valid) == (1, None, None, "fine", None)
    assert "broken" in malformed[MALFORMED_RECORD_COLUMN]


def test_messages_round_trip_through_kafka_records(spark):
    attributes = {"text": "é x", "uuid": "u", "empty": None}
    messages = spark.createDataFrame(
        [(b"\xff", attributes), (None, None)],
        "data binary, attributes map<string,string>",
    )
    stale_header = struct(lit("text").alias("key"), lit(b"old").alias("value"))
    metadata = {
        "topic": "news",
        "partition": 3,
        "offset": 2,
        "timestamp": datetime(2024, 3, 1),
    }
    records = (
        topics.to_kafka_records(messages)
        .withColumn("headers", array_prepend("headers", stale_header))
        .withColumns({name: lit(value) for name, value in metadata.items()})
    )
    received = topics.from_kafka_records(records)
    assert received.select("data", "attributes").collect() == messages.collect()
    assert tuple(received.select("feed", "channel").first()) == ("news", "news/3")
    assert topics.build_kafka_options("kafka://a:1,b:2/news", "subscribe") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "news",
    }


def create_failing_df(spark):
    return spark.range(9).filter(assert_true(col("id") < 8, "stopped midway").isNull())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table_path = str(tmp_path / "table")
    commits.write_version(spark.range(3), table_path)
    with pytest.raises(Exception, match="stopped midway"):
        commits.write_version(create_failing_df(spark), table_path)
    assert commits.read_latest_version(spark, table_path).count() == 3
    commits.write_version(spark.range(5), table_path)
    assert commits.read_latest_version(spark, table_path).count() == 5


def test_multi_table_commit_is_atomic(spark, tmp_path):
    folder = tmp_path / "state"
    with pytest.raises(Exception, match="stopped midway"):
        commits.commit_tables(
            {"good": spark.range(3), "bad": create_failing_df(spark)}, str(folder)
        )
    assert not folder.exists()


def test_append_batch_is_idempotent_and_atomic(spark, tmp_path):
    table_path = str(tmp_path / "table")
    df = spark.range(3)
    assert commits.read_batches(spark, table_path, df.schema).count() == 0
    with pytest.raises(Exception, match="stopped midway"):
        commits.append_batch(create_failing_df(spark), table_path, 0)
    assert [
        commits.append_batch(df, table_path, batch_id) for batch_id in (0, 0, 1)
    ] == [True, False, True]
    assert spark.read.parquet(table_path).count() == 6


def test_releasing_stages_deletes_only_tables_staged_in_scope(spark):
    outer_df = stage(spark.range(3))
    with releasing_stages():
        inner_dfs = [stage(outer_df), *run_concurrently(spark, lambda: stage(outer_df))]
        files = [df.inputFiles()[0] for df in (outer_df, *inner_dfs)]
        assert all(commits.exists(spark, file) for file in files)
    assert [commits.exists(spark, file) for file in files] == [True, False, False]


def mock_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, chosen=None)
    context.getCheckpointDir = lambda: context.chosen
    context.setCheckpointDir = lambda folder: setattr(context, "chosen", folder)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_non_local_master_requires_checkpoint_dir():
    configured = mock_session("yarn", "hdfs:///scratch")
    assert (
        get_shared_folder(configured)
        == configured.sparkContext.chosen
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session("yarn", None))
    local = mock_session("local[2]", None)
    assert (
        get_shared_folder(local)
        == get_shared_folder(local)
        == local.sparkContext.chosen
    )
