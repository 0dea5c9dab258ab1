"""Tests for the output and idempotency of batch jobs and CLI commands."""

import re
from operator import attrgetter, itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from tests.support.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
)
from tests.support.folders import append_stream_file
from topictide.cli import main
from topictide.sources.commits import read_latest_version
from topictide.sources.state import read_state, list_state_versions
from topictide.sources.topics import read_published_messages


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_publish_rerun_appends_only_missing_posts(spark, invented, tmp_path, run):
    command = (
        "publish",
        f"{invented.path}/posts.parquet",
        tmp_path,
        "--categories",
        "sci.med",
    )
    run(*command, "--trial-size", 3)
    assert read_published_messages(spark, str(tmp_path)).count() == 3
    run(*command)
    output_files = list_parquet_files(tmp_path)
    run(*command)
    assert list_parquet_files(tmp_path) == output_files
    published_df = read_published_messages(spark, str(tmp_path)).select(
        col("seq").alias("post_id")
    )
    expected = group_rows(invented.rows("posts"), "category", "split_name")[
        "sci.med", "train"
    ]
    assert_same_rows(collect_rows(published_df), select_columns(expected, "post_id"))


def test_end_to_end_is_idempotent(invented, tmp_path, run):
    run("end-to-end", f"{invented.path}/posts.parquet", tmp_path)
    output_files = list_parquet_files(tmp_path)
    assert list_parquet_files(tmp_path / "feed" / "updates")
    run("end-to-end", f"{invented.path}/posts.parquet", tmp_path)
    assert list_parquet_files(tmp_path) == output_files


def test_keyed_and_corpus_consumers_match_on_single_message_batches(
    spark, tmp_path, run, capsys
):
    topic = tmp_path / "topic"
    for seq, (uuid, text) in enumerate(["aa", "ba", "cz", "bz", "ba"]):
        append_stream_file(
            topic,
            "messages",
            [{"seq": seq, "attributes": {"uuid": uuid, "text": text * 5}}],
        )
    run("consume-by-key", topic, tmp_path / "keyed", "--threshold", 0.3)
    options = ("--threshold", 0.3, "--state", tmp_path / "state", "--batch-limit", 1)
    run("consume", topic, tmp_path / "whole", *options)

    keyed_df = spark.read.parquet(str(tmp_path / "keyed" / "updates"))
    corpus_df = (
        spark.read.parquet(str(tmp_path / "whole" / "updates"))
        .groupBy(col("step").alias("seq"), "cluster_id", "updates", "n_documents")
        .agg(min_by("uuid", "first_seq").alias("first_uuid"))
        .drop("cluster_id")
    )
    assert keyed_df.count() == 7
    assert_same_rows(
        collect_rows(corpus_df), collect_rows(keyed_df.select(*corpus_df.columns))
    )

    reactivated_rows = [("Update", "a", "aaaaa"), ("Update", "b", "aaaaa")]
    for feed in ("keyed", "whole"):
        run("tail", tmp_path / feed, "--updates", 2)
        printed = re.findall(
            r"(Update|New cluster):[^|]+\|(\w) *\|(\w+)", capsys.readouterr().out
        )
        assert sorted(printed) == [("New cluster", "c", "zzzzz"), *reactivated_rows]

    run("announce", tmp_path / "whole", tmp_path / "text")
    first, second = (
        "".join(
            path.read_text()
            for path in sorted(tmp_path.glob(f"text/*/step={step}/*.txt"))
        )
        for step in (0, 1)
    )
    cluster_id = first.split()[2]
    member_line = '  1. {"uuid":"a","text":"aaaaa"}\n'
    assert first == f"New cluster: {cluster_id}\n{member_line}"
    assert (
        second
        == f'Update:      {cluster_id}\n{member_line}  2. {{"uuid":"b","text":"aaaaa"}}\n'
    )


def test_decode_quarantines_invalid_messages_unless_strict(
    spark, invented, tmp_path, run
):
    command = ("decode", f"{invented.path}/messages.parquet", tmp_path)
    with pytest.raises(Exception, match="invalid input at seq"):
        run(*command, "--strict")
    assert not list_parquet_files(tmp_path)
    run(*command)
    valid_df = read_latest_version(spark, f"{tmp_path}/documents")
    assert_same_rows(
        collect_rows(valid_df), select_columns(invented.decoded(), *valid_df.columns)
    )
    quarantine_df = read_latest_version(spark, f"{tmp_path}/quarantine").drop("status")
    invalid_df = read_published_messages(spark, command[1]).join(
        valid_df, "seq", "left_anti"
    )
    assert_same_rows(collect_rows(quarantine_df), collect_rows(invalid_df))


def total_weight(state):
    return state.summaries.agg(F.sum("n")).first()[0]


def assert_state_consistent(state):
    """Assert that documents with a model are registered and entry sizes match member counts."""
    cluster_key = ["feed", "cluster_id"]
    clustered_df = state.documents.join(state.summaries, "feed", "left_semi")
    assert clustered_df.join(
        state.registry.members, [*cluster_key, "uuid"], "left_anti"
    ).isEmpty()
    sizes_df = state.registry.members.groupBy(*cluster_key).agg(
        count("*").alias("size")
    )
    assert_same_rows(
        collect_rows(state.registry.entries.select(*cluster_key, "size")),
        collect_rows(sizes_df),
    )


@pytest.mark.parametrize("later_half_first", [False, True])
def test_resume_on_growing_backlog_fits_each_record_exactly_once(
    spark, invented, tmp_path, run, later_half_first
):
    backlog = tmp_path / "backlog"
    target = str(tmp_path / "state")
    rows = sorted(
        invented.rows("embedded_docs"), key=itemgetter("seq"), reverse=later_half_first
    )
    append_stream_file(backlog, "embedded_docs", rows[:70])
    run("resume", backlog, target, "--state", invented.path)
    before_df = read_state(spark, target).documents
    append_stream_file(backlog, "embedded_docs", rows[70:])
    for _ in range(2):
        run("resume", backlog, target, "--state", target)

    assert list_state_versions(spark, target) == [70, len(rows)]
    state = read_state(spark, target)
    n_valid = len(invented.arrivals())
    assert (
        total_weight(state) == total_weight(read_state(spark, invented.path)) + n_valid
    )
    assert spark.read.parquet(f"{target}/*/quarantine").count() == len(rows) - n_valid
    assert_state_consistent(state)

    cluster_key = ["feed", "cluster_id"]
    new_members_df = state.documents.select(*cluster_key, "uuid").subtract(
        before_df.select(*cluster_key, "uuid")
    )
    changed_df = state.documents.join(new_members_df, cluster_key, "left_semi").select(
        *cluster_key, "uuid", "text"
    )
    updates_df = spark.read.parquet(f"{target}/taken={len(rows)}/updates")
    assert_same_rows(
        collect_rows(updates_df.select(*changed_df.columns)), collect_rows(changed_df)
    )


def test_reembed_writes_new_state_and_rejects_existing_target(
    spark, invented, tmp_path, run
):
    run("reembed", invented.path, tmp_path, "--dimension", 16)
    state = read_state(spark, str(tmp_path))
    assert {len(row.vector) for row in state.documents.collect()} == {16}
    assert total_weight(state) == len(invented.rows("saved_docs"))
    assert_state_consistent(state)
    with pytest.raises(FileExistsError):
        run("reembed", invented.path, tmp_path)


def test_backfill_rerun_replaces_previous_version(spark, invented, tmp_path, run):
    command = (
        "backfill",
        f"{invented.path}/embedded_docs.parquet",
        tmp_path / "updates",
    )
    run(*command, "--threshold", 0.2)
    run(*command)
    run("query", "backfill_daily_updates", invented.path, tmp_path / "once")
    latest_df = read_latest_version(spark, f"{tmp_path}/updates")
    assert_same_rows(
        collect_rows(latest_df),
        collect_rows(read_latest_version(spark, f"{tmp_path}/once")),
    )
    assert list(tmp_path.glob("updates/version=2/day=2024-03-01"))


def test_expire_is_idempotent_and_leaves_state_resumable(
    spark, invented, tmp_path, run
):
    run("expire", invented.path, tmp_path / "once", "--before", 50)
    run("expire", tmp_path / "once", tmp_path / "twice", "--before", 50)
    once, twice = (
        read_state(spark, f"{tmp_path}/{name}") for name in ("once", "twice")
    )
    assert once.documents.count() == len(invented.rows("saved_docs")) - 50
    for name in ("documents", "summaries", "registry.entries", "registry.members"):
        get_table = attrgetter(name)
        assert_same_rows(collect_rows(get_table(twice)), collect_rows(get_table(once)))
    run(
        "resume",
        f"{invented.path}/embedded_docs.parquet",
        tmp_path,
        "--state",
        tmp_path / "once",
    )
    assert_state_consistent(read_state(spark, str(tmp_path)))
