"""Sink configuration and helpers for appending and upserting streams into tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topictide.operators.groups import get_latest_rows
from topictide.sources.commits import append_batch, read_batches


@dataclass(frozen=True)
class Sink:
    """The output location, checkpoint and trigger of a streaming query.

    Attributes:
        target: The output directory.
        checkpoint: The checkpoint directory; defaults to `_checkpoint` under the target.
            A target must always be used with the same checkpoint.
        interval: The processing-time trigger interval, such as `30 seconds`. If set, the query
            runs until stopped. By default it processes the available data and terminates.
    """

    target: str
    checkpoint: str | None = None
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.checkpoint or f"{self.target}/_checkpoint"
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def append_stream(rows: DataFrame, sink: Sink) -> RunningJob:
    """Append a stream to a Parquet table with exactly-once semantics."""
    spark, schema = rows.sparkSession, rows.schema
    query = sink.start(rows.writeStream.format("parquet").option("path", sink.target))
    return RunningJob(query, lambda: spark.read.schema(schema).parquet(sink.target))


def upsert_stream(aggregated: DataFrame, keys: Sequence[str], sink: Sink) -> RunningJob:
    """Upsert the results of a streaming aggregation into a table by key.

    Each batch appends only its changed rows, and the latest row per key is selected on read.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_stateful_batch(batch_df, sink.target, batch_id)

    def read_output() -> DataFrame:
        changes = read_batches(aggregated.sparkSession, sink.target, aggregated.schema)
        return get_latest_rows(changes, keys, "batch").drop("batch")

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
    return RunningJob(sink.start(writer), read_output)


def append_stateful_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Append like `append_batch`, but still evaluate a replayed batch to commit its state."""
    if not append_batch(rows, table, batch_id):
        rows.write.format("noop").mode("append").save()
