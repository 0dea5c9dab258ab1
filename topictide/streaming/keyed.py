"""Streaming clustering with one model per key, emitting an update whenever a cluster changes.

A key starts in the state store (`small_keys`) and migrates to distributed tables (`large_keys`)
once it is too large for one task. Its rows then bypass the stateful task (`routing`). Both paths
produce the same results. A key's valid arrivals are numbered from 1 as `step`. Four tables are
written under the target:

- `updates`: one row per arrival and changed cluster, defined as the members of `label` at `step`.
- `moves`: each step at which a document's `label` was first assigned or changed.
- `documents`: the text of every valid arrival.
- `quarantine`: the full invalid arrivals, with the rejection reason in `status`.

Listing all members in every update would be quadratic in the size of a cluster. These tables grow
linearly, and `read_update_documents` reconstructs the members of any update from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from topictide.encoders import Encoder
from topictide.operators.embedding import vectorize_messages
from topictide.operators.groups import Transform, null_safe_join, route_by_size, stack
from topictide.operators.history import BIRTH_COLUMNS
from topictide.operators.ordered import with_next
from topictide.operators.replay import with_cluster_id
from topictide.operators.tracking import format_updates
from topictide.operators.validity import is_ok, filter_invalid
from topictide.session import (
    materialize,
    releasing_stages,
    run_concurrently,
    new_scratch_path,
    stage,
)
from topictide.settings import DEFAULT_RULE, TEXT_RULE, FitRule, Limits
from topictide.sources.commits import (
    append_batch,
    create_empty_table,
    exists,
    read_batches,
)
from topictide.streaming.large_keys import BatchChanges, LargeKeyStore
from topictide.streaming.routing import LargeKeyRegistry
from topictide.streaming.sinks import RunningJob, Sink
from topictide.streaming.small_keys import annotate_arrivals, extract_changes

_ARRIVAL_COLUMNS = ("seq", "uuid", "text", "vector")
_MICROSECOND_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def cluster_texts(
    messages: DataFrame,
    sink: Sink,
    encoder: Encoder,
    keys: Sequence[str] = ("channel",),
    rule: FitRule = TEXT_RULE,
    backlog: DataFrame | None = None,
) -> RunningJob:
    """Run the end-to-end consumer: decode, embed, normalise and cluster a stream of messages."""
    preprocess = partial(vectorize_messages, encoder=encoder)
    return cluster_stream(messages, sink, keys, rule, backlog, preprocess)


def cluster_stream(
    stream: DataFrame,
    sink: Sink,
    keys: Sequence[str],
    rule: FitRule = DEFAULT_RULE,
    backlog: DataFrame | None = None,
    preprocess: Transform = lambda arrivals: arrivals,
) -> RunningJob:
    """Cluster a stream of (keys, seq, uuid, text, vector, status); the job's output is `updates`.

    Args:
        stream: The arrivals, or rows with the key columns that `preprocess` converts to arrivals.
        sink: The destination of the output tables.
        keys: The grouping columns, with one model per key.
        rule: The radius threshold and the tolerance for ties.
        backlog: A static table of the rows already in the stream. On the first run, its large
            keys are routed directly to distributed tables, bypassing the stateful task.
        preprocess: A row-wise transformation, applied once per row after routing.
    """
    spark = stream.sparkSession
    arrivals = preprocess(stream)
    invalid_schema = filter_invalid(arrivals).schema
    if backlog is None or exists(spark, f"{sink.target}/updates"):
        backlog = create_empty_table(spark, stream.select(*keys).schema)
    registry = LargeKeyRegistry(f"{sink.target}/large_keys/outgrown", keys, backlog)
    store = LargeKeyStore(
        spark, f"{sink.target}/large_keys", arrivals.select(*keys).schema, rule
    )

    # Serialise invalid arrivals as JSON in the same stream, so that one checkpoint covers all
    # outputs and the encoder runs once.
    record_json = when(
        ~is_ok(), to_json(struct(*invalid_schema.names), _MICROSECOND_JSON_OPTIONS)
    ).alias("record")
    parsed_record = from_json(
        "record", invalid_schema, _MICROSECOND_JSON_OPTIONS
    ).alias("record")
    columns = [*keys, *_ARRIVAL_COLUMNS, "status", record_json]
    small_df, large_df = (
        preprocess(df).select(*columns) for df in registry.split(stream)
    )
    annotated = stack(annotate_arrivals(small_df, keys, rule), large_df)

    @releasing_stages()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = stage(batch_df)
        changes = extract_changes(batch_df, keys)
        large_key_rows = batch_df.filter(col("vector").isNotNull()).select(
            *keys, "step", *_ARRIVAL_COLUMNS
        )
        if large_key_rows.count():
            changes = BatchChanges(
                *map(stack, changes, store.take_batch(large_key_rows, batch_id))
            )
            registry.add(large_key_rows, batch_id)
        tables = {
            **changes._asdict(),
            "updates": _format_cluster_updates(changes.updates, keys),
            "quarantine": filter_invalid(batch_df)
            .select(parsed_record)
            .select("record.*"),
        }
        writes = [
            partial(append_batch, df, f"{sink.target}/{name}", batch_id)
            for name, df in tables.items()
        ]
        run_concurrently(batch_df.sparkSession, *writes)

    def read_output() -> DataFrame:
        empty_updates = extract_changes(
            create_empty_table(spark, annotated.schema), keys
        ).updates
        schema = _format_cluster_updates(empty_updates, keys).schema
        return read_batches(spark, f"{sink.target}/updates", schema).drop("batch")

    return RunningJob(
        sink.start(annotated.writeStream.foreachBatch(write_batch)), read_output
    )


def compute_cluster_updates(
    arrivals: DataFrame, keys: Sequence[str], rule: FitRule = DEFAULT_RULE
) -> DataFrame:
    """Return the `updates` rows that `cluster_stream` would write, for a static arrivals table."""
    spark = arrivals.sparkSession

    def cluster_large_keys(df: DataFrame) -> DataFrame:
        scratch_path = new_scratch_path(spark, "large-keys")
        null_step = lit(None).cast("bigint")
        store = LargeKeyStore(spark, scratch_path, df.select(*keys).schema, rule)
        return store.take_batch(df.withColumn("step", null_step), 0).updates

    updates = route_by_size(
        materialize(
            arrivals.filter(is_ok()).select(*keys, *_ARRIVAL_COLUMNS, "status")
        ),
        keys,
        small=lambda df: extract_changes(
            annotate_arrivals(df, keys, rule), keys
        ).updates,
        large=cluster_large_keys,
        limit=Limits.of(spark).tile_rows,
    )
    return _format_cluster_updates(updates, keys)


def read_update_documents(
    updates: DataFrame, target: str, keys: Sequence[str]
) -> DataFrame:
    """Expand the given rows of the `updates` table to one row per cluster member.

    Adds the member's `uuid` and `first_seq`, and its `text` as of the update.
    """
    document_keys = [*keys, "uuid"]
    step = col("step")
    moves, arrivals = (
        updates.sparkSession.read.parquet(f"{target}/{name}").withColumnRenamed(
            "step", "since"
        )
        for name in ("moves", "documents")
    )

    def join_as_of_step(
        df: DataFrame, versions: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        joined = null_safe_join(
            df, with_next(versions, document_keys, "since", "until"), join_keys
        )
        is_valid = (col("since") <= step) & coalesce(step < col("until"), lit(True))
        return joined.filter(is_valid).drop("since", "until")

    members = join_as_of_step(
        updates, moves.select(*document_keys, "since", "label"), [*keys, "label"]
    )
    texts = join_as_of_step(
        members, arrivals.select(*document_keys, "since", "text"), document_keys
    )
    first_seqs = arrivals.groupBy(*document_keys).agg(
        min_by("seq", "since").alias("first_seq")
    )
    return null_safe_join(texts, first_seqs, document_keys)


def _format_cluster_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return format_updates(with_cluster_id(updates, keys).drop(*BIRTH_COLUMNS))
