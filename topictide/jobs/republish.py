"""Repair and republish messages quarantined by the consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_validate_utf8, when

from topictide.functions.scalars import hashed_id
from topictide.operators.messages import (
    decode_messages,
    encode_messages,
    first_deliveries,
)
from topictide.operators.validity import filter_valid, filter_invalid
from topictide.session import stage
from topictide.sources.commits import write_version
from topictide.sources.topics import read_publications, write_messages

REPUBLISHED = "republished"


def republish_quarantine(
    messages: DataFrame, topic: str, quarantine_path: str, origin: str = "repairs"
) -> DataFrame:
    """Repair messages with no valid delivery and append them idempotently to a file-based topic.

    Missing text falls back to the payload if it is valid UTF-8, and a missing uuid is derived from
    the message ID. A message is marked `superseded` if a later valid message has the same feed and
    uuid, since republishing would overwrite the newer version, or `lost` if it has no recoverable
    text. Both are written intact, with their `outcome`, to a new version of `quarantine_path`.

    Returns:
        Each such `message_id` with its first delivery's `seq` and `feed`, and its `outcome`.
        Republished rows also have the published `uuid` and `text`, and a `new_uuid` flag.
    """
    classified = stage(_classify_invalid_messages(messages))
    is_repaired = col("outcome") == REPUBLISHED
    documents = classified.filter(is_repaired).select(
        col("seq").alias("source_id"),
        "feed",
        "channel",
        coalesce("uuid", hashed_id(lit(origin), col("message_id"))).alias("uuid"),
        "text",
    )
    write_messages(encode_messages(documents), topic, origin)
    write_version(
        classified.filter(~is_repaired).select(*messages.columns, "outcome"),
        quarantine_path,
    )

    published = read_publications(messages.sparkSession, topic).filter(
        col("origin") == origin
    )
    republished = published.select(col("source_id").alias("seq"), "attributes")
    return (
        classified.drop("attributes")
        .join(republished, "seq", "left")
        .select(
            "message_id",
            "seq",
            "feed",
            "outcome",
            when(is_repaired, col("attributes.uuid")).alias("uuid"),
            (is_repaired & col("uuid").isNull()).alias("new_uuid"),
            when(is_repaired, col("attributes.text")).alias("text"),
        )
    )


def _classify_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the first delivery of each always-invalid message with `uuid`, `text`, `outcome`."""
    decoded = decode_messages(messages)
    valid = filter_valid(decoded)
    invalid = first_deliveries(filter_invalid(decoded).select(*messages.columns))
    candidates = invalid.join(
        valid.select("message_id").distinct(), "message_id", "left_anti"
    )
    payload = try_validate_utf8(col("data").cast("string"))
    candidates = candidates.withColumns(
        {"uuid": col("attributes.uuid"), "text": coalesce("attributes.text", payload)}
    )
    latest_valid = valid.groupBy("feed", "uuid").agg(F.max("seq").alias("newest_seq"))
    outcome = (
        when(col("newest_seq") > col("seq"), "superseded")
        .when(col("text").isNull(), "lost")
        .otherwise(REPUBLISHED)
    )
    return candidates.join(latest_valid, ["feed", "uuid"], "left").withColumn(
        "outcome", outcome
    )
