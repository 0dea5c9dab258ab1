"""Message topics backed by a Parquet directory, or by Kafka if its connector is installed.

A message has a `data` payload, string `attributes`, and a unique `seq` for ordering. Like a broker,
a file-based topic assigns each message an offset, id and timestamps. It also records each message's
`origin` and `source_id` to deduplicate repeated writes. Multiple producers can share a file-based
topic as long as they do not write concurrently.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    current_timestamp,
    greatest,
    lit,
    map_entries,
    map_from_entries,
    reverse,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
)

from topictide.sources.commits import (
    append_batch,
    list_partition_numbers,
    find_missing_rows,
    read_committed,
)
from topictide.sources.tables import SCHEMAS, stream_parquet

_MAX_KAFKA_PARTITIONS = 1 << 16
_PUBLICATION_SCHEMA = f"origin string, source_id bigint, {SCHEMAS['messages']}"


def read_messages(
    spark: SparkSession, topic: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream messages from a directory or from `kafka://servers/topic`.

    `batch_limit` caps the micro-batch size, in files for a directory and in records for Kafka.
    """
    if not is_kafka_topic(topic):
        return stream_parquet(spark, topic, SCHEMAS["messages"], batch_limit)
    reader = spark.readStream.format("kafka").options(
        **build_kafka_options(topic, "subscribe"),
        includeHeaders=True,
        startingOffsets="earliest",
    )
    if batch_limit is not None:
        reader = reader.option("maxOffsetsPerTrigger", batch_limit)
    return from_kafka_records(reader.load())


def read_published_messages(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in a file-based topic."""
    return spark.read.schema(SCHEMAS["messages"]).parquet(
        topic, recursiveFileLookup=True
    )


def read_publications(spark: SparkSession, topic: str) -> DataFrame:
    """Read the file-based output of `write_messages`, including `origin` and `source_id`."""
    return read_committed(spark, topic, _PUBLICATION_SCHEMA).drop("batch")


def write_messages(messages: DataFrame, topic: str, origin: str) -> None:
    """Publish (source_id, data, attributes), where `source_id` is unique within `origin`.

    For a file-based topic, only new source ids are appended, in id order after existing messages.
    Reruns are therefore idempotent, while edits (same uuid, new source id) are still published.
    `feed` and `channel` default to `origin` if the columns are absent. Kafka delivery is
    at-least-once.
    """
    if is_kafka_topic(topic):
        to_kafka_records(messages).write.save(
            format="kafka", **build_kafka_options(topic, "topic")
        )
        return
    spark = messages.sparkSession
    offset = 0
    last_micros = None
    batch_ids = list_partition_numbers(spark, f"{topic}/batch")
    if batch_ids:
        existing = read_publications(spark, topic)
        messages = find_missing_rows(
            messages, existing.filter(col("origin") == origin), "source_id"
        )
        if (min_source_id := messages.agg(F.min("source_id")).first()[0]) is None:
            return
        # Only a topic's first batch can be empty, so the last batch has the latest message.
        last_batch = read_publications(spark, f"{topic}/batch={batch_ids[-1]}")
        high_water_marks = last_batch.agg(
            F.max("seq"), unix_micros(F.max("received_at"))
        )
        last_seq, last_micros = high_water_marks.first()
        offset = 0 if last_seq is None else max(last_seq + 1 - min_source_id, 0)

    seq = col("source_id").cast("bigint") + offset
    now = current_timestamp()
    metadata_cols = {
        **{
            name: lit(origin)
            for name in ("feed", "channel")
            if name not in messages.columns
        },
        "origin": lit(origin),
        "source_id": col("source_id").cast("bigint"),
        "seq": seq,
        "message_id": seq,
        "publish_time": now,
        "received_at": greatest(now, timestamp_micros(lit(last_micros).cast("bigint"))),
    }
    if not append_batch(
        messages.withColumns(metadata_cols), topic, max(batch_ids, default=-1) + 1
    ):
        raise OSError(f"another producer has just written to {topic}; publish again")


def build_kafka_options(topic: str, topic_option: str) -> dict[str, str]:
    """Build connector options from `kafka://servers/name`, setting `topic_option` to the name."""
    url = urlsplit(topic)
    return {"kafka.bootstrap.servers": url.netloc, topic_option: url.path.lstrip("/")}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with attributes as headers.

    Records are keyed by uuid to preserve the order of each document's edits.
    """

    def to_header(entry: Column) -> Column:
        return struct(
            entry["key"].alias("key"), entry["value"].cast("binary").alias("value")
        )

    return messages.select(
        col("attributes")["uuid"].alias("key"),
        col("data").alias("value"),
        transform(map_entries("attributes"), to_header).alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, mapping topics to feeds and partitions to channels.

    Headers are deduplicated by key, keeping the last value.
    """
    headers = reverse("headers")
    unique_headers = F.filter(
        headers,
        lambda header, index: array_position(headers["key"], header["key"])
        == index + 1,
    )
    seq = col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")
    return records.select(
        seq.alias("seq"),
        seq.alias("message_id"),
        col("topic").alias("feed"),
        concat_ws("/", "topic", "partition").alias("channel"),
        col("timestamp").alias("publish_time"),
        col("timestamp").alias("received_at"),
        col("value").alias("data"),
        map_from_entries(unique_headers).cast("map<string,string>").alias("attributes"),
    )


def is_kafka_topic(topic: str) -> bool:
    """Return whether `topic` is a Kafka URL rather than a directory path."""
    return topic.startswith("kafka://")
