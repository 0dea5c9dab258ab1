"""Encode documents as messages and decode messages into documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, min_by, struct, when

from topictide.functions.scalars import hashed_id
from topictide.functions.text import flatten_newlines, truncate_text
from topictide.operators.validity import OK, is_ok

# Maximum length of the text published by the producer, in code points.
MAX_MESSAGE_LENGTH = 140


def assign_document_ids(
    documents: DataFrame, source: str, unique_key: Sequence[str]
) -> DataFrame:
    """Add a `uuid` hashed from the source name and columns that are unique within that source.

    Duplicate texts get different ids, and ids are deterministic across task retries and reruns.
    """
    return documents.withColumn("uuid", hashed_id(lit(source), *map(col, unique_key)))


def encode_messages(documents: DataFrame) -> DataFrame:
    """Replace `uuid` and `text` with a UTF-8 payload and attributes. Null text becomes empty."""
    text = flatten_newlines(coalesce("text", lit("")))
    attributes = create_map(lit("text"), text, lit("uuid"), col("uuid"))
    encoded = documents.withColumns(
        {"data": text.cast("binary"), "attributes": attributes}
    )
    return encoded.drop("uuid", "text")


def texts_to_messages(
    texts: DataFrame,
    source: str,
    id_column: str,
    max_length: int | None = MAX_MESSAGE_LENGTH,
) -> DataFrame:
    """Truncate each `text`, assign it an id and encode it as a message.

    `id_column` must hold unique integers and becomes `source_id`. Existing `feed`, `channel` and
    `uuid` columns are preserved; a repeated uuid represents an edit to that document.
    """
    truncated = texts.select(
        col(id_column).cast("bigint").alias("source_id"),
        truncate_text(col("text"), max_length).alias("text"),
        *(name for name in ("feed", "channel", "uuid") if name in texts.columns),
    )
    if "uuid" not in texts.columns:
        truncated = assign_document_ids(truncated, source, ["source_id"])
    return encode_messages(truncated)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add `status` and, for valid messages, `uuid` and `text` with newlines flattened.

    Both fields come from the attributes; the payload is not read. The status is `no_text`,
    `no_uuid` or `ok`.
    """
    text = col("attributes")["text"]
    uuid = col("attributes")["uuid"]
    status = when(text.isNull(), "no_text").when(uuid.isNull(), "no_uuid").otherwise(OK)
    return messages.withColumn("status", status).withColumns(
        {"uuid": when(is_ok(), uuid), "text": when(is_ok(), flatten_newlines(text))}
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by `message_id`, keeping the delivery with the lowest `seq`."""
    first = min_by(struct(*messages.columns), "seq").alias("first")
    return messages.groupBy("message_id").agg(first).select("first.*")
