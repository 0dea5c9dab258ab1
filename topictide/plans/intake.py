"""Queries that ingest messages and store them as documents with normalized embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_entries, sort_array

from topictide.analytics import audits
from topictide.encoders import BigramEncoder, SentenceEncoder
from topictide.jobs.decode import decode_to_tables
from topictide.operators import documents, embedding, messages
from topictide.operators.validity import filter_valid
from topictide.plans.inputs import (
    create_scratch_sink,
    read_arrivals,
    write_and_read_back,
    read_valid_arrivals,
)
from topictide.session import new_scratch_path
from topictide.sources.state import FEED
from topictide.sources.tables import read_table, stream_table
from topictide.streaming import delivery, monitors
from topictide.streaming.sinks import append_stream


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw messages to a landing table and return them with attributes sorted by key."""
    stream = stream_table(spark, data_dir, "messages")
    landed = append_stream(stream, create_scratch_sink(spark, "landing")).result()
    return landed.withColumn("attributes", sort_array(map_entries("attributes")))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into document and quarantine tables and return each delivery's status."""
    raw_messages = read_table(spark, data_dir, "messages")
    decoded = decode_to_tables(raw_messages, new_scratch_path(spark, "decoded"))
    return decoded.select("seq", "feed", "status", "uuid", "text")


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by broker message ID, keeping the first delivery."""
    stream = stream_table(spark, data_dir, "messages")
    deduplicated = delivery.drop_redeliveries(
        stream, create_scratch_sink(spark, "first-deliveries")
    ).result()
    return deduplicated.select(
        "message_id", "seq", "feed", "received_at", "attributes.uuid", "attributes.text"
    )


def audit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payloads against the text attribute and count each outcome per feed."""
    return audits.audit_payloads(read_table(spark, data_dir, "messages"))


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly stream volume, redeliveries, invalid messages and delivery lag per feed."""
    stream = stream_table(spark, data_dir, "messages")
    return monitors.watch_throughput(
        stream, create_scratch_sink(spark, "throughput")
    ).result()


def approx_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative document counts per feed for state sizing."""
    return audits.estimate_state_growth(read_table(spark, data_dir, "messages"))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each document's full text with the bigram encoder, which needs no model weights."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return embedding.embed_text(texts, BigramEncoder())


def embed_text_model(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Embed each valid message with a 384-dimensional ONNX sentence model.

    The model directory defaults to the `spark.topictide.sentenceModel` setting.
    """
    encoder = SentenceEncoder(model or spark.conf.get("spark.topictide.sentenceModel"))
    decoded = filter_valid(
        messages.decode_messages(read_table(spark, data_dir, "messages"))
    )
    # Inference costs far more than a shuffle, so repartition rather than rely on file splits.
    texts = decoded.select("seq", "feed", "uuid", "text").repartition("seq")
    return embedding.embed_text(texts, encoder)


def normalize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming embedding's L2 norm and unit vector, or why it failed validation."""
    unit_vector = col("vector").alias("normalized_text_embedding")
    return read_arrivals(spark, data_dir).select(
        "seq", "uuid", "status", "norm", unit_vector
    )


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document store after upserting the valid incoming documents."""
    saved = read_table(spark, data_dir, "saved_docs")
    merged = documents.upsert_documents(
        saved, read_valid_arrivals(spark, data_dir), FEED
    )
    return write_and_read_back(merged, "documents")
