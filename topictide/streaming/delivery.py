"""Streaming jobs that publish messages and write messages and cluster updates to tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from topictide.analytics.membership import current_membership
from topictide.operators.messages import (
    MAX_MESSAGE_LENGTH,
    first_deliveries,
    texts_to_messages,
)
from topictide.sources.commits import append_batch, append_missing, read_batches
from topictide.sources.topics import read_publications, write_messages
from topictide.streaming.repeats import deduplicate_stream
from topictide.streaming.sinks import RunningJob, Sink, append_stream, upsert_stream


def publish_stream(
    texts: DataFrame,
    sink: Sink,
    origin: str,
    position: str,
    limit: int | None = MAX_MESSAGE_LENGTH,
) -> RunningJob:
    """Publish each row's `text` to the sink's topic, with an ID from `origin` and `position`."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_messages(batch_df, sink.target, origin)

    messages = texts_to_messages(texts, origin, position, limit)
    query = sink.start(messages.writeStream.foreachBatch(write_batch))
    return RunningJob(query, lambda: read_publications(texts.sparkSession, sink.target))


def drop_redeliveries(messages: DataFrame, sink: Sink) -> RunningJob:
    """Append each `message_id`'s first delivery to a table, which can itself be read as a topic.

    Batches are deduplicated against the target table, so arbitrarily late duplicates are dropped.
    Deliveries without an ID cannot be deduplicated and are written to `<target>-quarantine`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_id = col("message_id").isNotNull()
        append_missing(
            first_deliveries(batch_df.filter(has_id)), sink.target, "message_id"
        )
        if not (missing_id_df := batch_df.filter(~has_id)).isEmpty():
            append_batch(
                missing_id_df, f"{sink.target.rstrip('/')}-quarantine", batch_id
            )

    def read_output() -> DataFrame:
        return read_batches(messages.sparkSession, sink.target, messages.schema).drop(
            "batch"
        )

    return RunningJob(
        sink.start(messages.writeStream.foreachBatch(write_batch)), read_output
    )


def write_updates(updates: DataFrame, sink: Sink) -> RunningJob:
    """Add `n_documents`, deduplicate updates on (cluster_id, step) and append them to a table."""
    with_counts = updates.withColumn("n_documents", size("documents").cast("bigint"))
    return append_stream(deduplicate_stream(with_counts, ["cluster_id", "step"]), sink)


def maintain_membership(updates: DataFrame, sink: Sink) -> RunningJob:
    """Upsert each document's current cluster. A late update never overwrites a newer one."""
    return upsert_stream(current_membership(updates), ["feed", "uuid"], sink)
