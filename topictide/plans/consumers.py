"""End-to-end pipelines, from arrivals to clusters with stable ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topictide.encoders import BigramEncoder
from topictide.functions.scalars import day_number_to_date
from topictide.functions.text import flatten_newlines, truncate_text
from topictide.jobs import announce, backfill, expire, publish, resume
from topictide.operators.embedding import vectorize_messages
from topictide.operators.messages import MAX_MESSAGE_LENGTH
from topictide.operators.text_clusters import cluster_text_table
from topictide.plans.inputs import (
    NONZERO_ENCODER,
    create_scratch_sink,
    read_arrivals,
    stream_arrivals,
    read_valid_arrivals,
)
from topictide.session import new_scratch_path
from topictide.sources.state import FEED, read_state
from topictide.sources.tables import read_table, stream_table
from topictide.streaming import keyed
from topictide.streaming.corpus_wide import (
    CorpusClustering,
    read_feed_members,
    read_feed_texts,
)


def cluster_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters created or updated by each message, per channel."""
    messages = stream_table(spark, data_dir, "messages")
    job = keyed.cluster_texts(
        messages, create_scratch_sink(spark, "channel-feed"), BigramEncoder()
    )
    return job.result().select(
        "seq", "first_uuid", "channel", "cluster_id", "updates", "n_documents"
    )


def latest_update_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents of the clusters changed in each channel's latest update."""
    messages = stream_table(spark, data_dir, "messages")
    sink = create_scratch_sink(spark, "channel-feed")
    updates = keyed.cluster_texts(messages, sink, BigramEncoder()).result()
    latest_steps = updates.groupBy("channel").agg(F.max("step").alias("step"))
    latest_updates = updates.join(latest_steps, ["channel", "step"], "left_semi")
    return keyed.read_update_documents(latest_updates, sink.target, ["channel"]).select(
        "channel", "seq", "heading", "updates", "uuid", "first_seq", "text"
    )


def cluster_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters created or updated by each embedded arrival, per channel."""
    arrivals = stream_arrivals(spark, data_dir)
    job = keyed.cluster_stream(
        arrivals, create_scratch_sink(spark, "channel-feed"), ["channel"]
    )
    return job.result().select(
        "seq",
        "first_uuid",
        "channel",
        "cluster_id",
        "born_seq",
        "updates",
        "n_documents",
    )


def cluster_stream_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters created or updated by each embedded arrival, per feed of any size."""
    sink = create_scratch_sink(spark, "feeds")
    backlog = read_table(spark, data_dir, "embedded_docs")
    job = keyed.cluster_stream(
        stream_arrivals(spark, data_dir), sink, FEED, backlog=backlog
    )
    return job.result().select(
        "seq", "first_uuid", "feed", "cluster_id", "born_seq", "updates", "n_documents"
    )


def cluster_texts_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document in the message stream with its cluster in the corpus-wide model."""
    consumer = CorpusClustering(
        spark, new_scratch_path(spark, "state"), create_scratch_sink(spark, "feed")
    )
    consumer.run(
        vectorize_messages(stream_table(spark, data_dir, "messages"), NONZERO_ENCODER)
    )
    return consumer.documents().select(
        "uuid", "first_seq", "text", "vector", "cluster_id", "centroid", "updates"
    )


def cluster_stream_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the clusters that changed each day in the corpus-wide model."""
    day = day_number_to_date(col("step")).alias("day")
    members = read_feed_members(spark, _run_daily_consumer(spark, data_dir))
    return members.select(day, "uuid", "cluster_id", "updates")


def announce_global_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily corpus-wide feed as human-readable text and return each member's line."""
    feed_path = _run_daily_consumer(spark, data_dir)
    output_path = new_scratch_path(spark, "announcements")
    day = day_number_to_date(col("step")).alias("day")
    members = read_feed_members(spark, feed_path)
    texts = read_feed_texts(spark, feed_path)
    return announce.announce_updates(members, output_path, texts).select(
        day, "uuid", "cluster_id", "updates", "heading", "place", "text"
    )


def corpus_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumer, and return each published post's category and cluster."""
    posts = read_table(spark, data_dir, "posts")
    return publish.corpus_to_clusters(
        posts, new_scratch_path(spark, "corpus-run"), NONZERO_ENCODER
    )


def resume_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog into the saved state and return each document's cluster."""
    state = read_state(spark, data_dir)
    backlog = read_arrivals(spark, data_dir)
    documents = resume.resume_saved_state(
        state, backlog, new_scratch_path(spark, "state")
    )
    return documents.select(
        "feed", "uuid", "cf_id", "cluster_id", "inherited_id", "updates"
    )


def reembed_saved_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed saved documents with the weight-free encoder and return vectors and clusters."""
    state = read_state(spark, data_dir)
    documents = resume.reembed_saved_state(
        state, NONZERO_ENCODER, new_scratch_path(spark, "state")
    )
    return documents.select(
        "feed", "uuid", "vector", "cf_id", "cluster_id", "inherited_id"
    )


def expire_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the older half of the saved documents and report each id's remaining membership."""
    state = read_state(spark, data_dir)
    output_path = new_scratch_path(spark, "state")
    return expire.expire_saved_state(
        state, expire.compute_midpoint_cutoff(state), output_path
    )


def backfill_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters created or updated by each day of stored arrivals, per feed."""
    arrivals = read_valid_arrivals(spark, data_dir)
    return backfill.backfill_daily_updates(
        arrivals, new_scratch_path(spark, "daily-updates"), FEED
    )


def cluster_documents_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's final cluster within its source, using message-formatted text."""
    message_text = flatten_newlines(
        truncate_text(col("text"), MAX_MESSAGE_LENGTH)
    ).alias("text")
    texts = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", message_text
    )
    return cluster_text_table(texts, "doc_id", ["source"], BigramEncoder())


def _run_daily_consumer(spark: SparkSession, data_dir: str) -> str:
    """Run the corpus-wide consumer in daily steps and return the path of its output feed."""
    state_path = new_scratch_path(spark, "state")
    sink = create_scratch_sink(spark, "feed")
    consumer = CorpusClustering(spark, state_path, sink, daily=True)
    consumer.run(stream_arrivals(spark, data_dir))
    return sink.target
