"""Producer queries that preprocess a corpus and publish it as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from topictide.functions import text
from topictide.jobs import publish, republish
from topictide.operators import corpus, messages
from topictide.plans.inputs import create_scratch_sink
from topictide.session import new_scratch_path
from topictide.sources import topics
from topictide.sources.corpus import load_corpus
from topictide.sources.tables import read_table, stream_table, get_table_path
from topictide.streaming import delivery

TRIAL_SIZE = 10


def publish_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, truncate and publish training posts from four categories, then read the topic back."""
    topic = new_scratch_path(spark, "topic")
    publish.publish_corpus(load_corpus(spark, get_table_path(data_dir, "posts")), topic)
    return _unpack_messages(topics.read_publications(spark, topic), "post_id")


def publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and publish a stream of documents, then read the topic back."""
    documents = stream_table(spark, data_dir, "documents")
    job = delivery.publish_stream(
        documents, create_scratch_sink(spark, "topic"), "documents", "doc_id"
    )
    return _unpack_messages(job.result(), "doc_id")


def publish_shared_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish from two producers to one topic, retry the first, then read the whole topic back."""
    topic = new_scratch_path(spark, "topic")
    arrivals = ("arrivals", "embedded_docs", "seq")
    documents = ("documents", "documents", "doc_id")
    for origin, table, id_col in (arrivals, documents, arrivals):
        texts = read_table(spark, data_dir, table)
        topics.write_messages(
            messages.texts_to_messages(texts, origin, id_col), topic, origin
        )
    published = topics.read_publications(spark, topic)
    metadata_cols = published.drop("data", "attributes").columns
    return published.select(
        *metadata_cols, "attributes.uuid", "attributes.text", "data"
    )


def republish_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish messages with no valid delivery, and return the outcome of each."""
    topic = new_scratch_path(spark, "topic")
    quarantine = new_scratch_path(spark, "quarantine")
    deliveries = read_table(spark, data_dir, "messages")
    return republish.republish_quarantine(deliveries, topic, quarantine)


def select_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select posts in the train and test categories, with a per-split category index as target."""
    posts = read_table(spark, data_dir, "posts")
    train = corpus.select_categories(posts, corpus.TRAIN_CATEGORIES, "train")
    test = corpus.select_categories(posts, corpus.TEST_CATEGORIES, "test")
    return train.unionByName(test).select(
        "post_id", "split_name", "category", "target", "text"
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the header, signature and quoted replies from each post."""
    cleaned = text.strip_boilerplate(col("text")).alias("text")
    return read_table(spark, data_dir, "posts").select("post_id", cleaned)


def take_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten training posts from the four categories, for a trial run."""
    posts = read_table(spark, data_dir, "posts")
    train = corpus.select_categories(posts, corpus.TRAIN_CATEGORIES, "train")
    return corpus.take_documents(train, TRIAL_SIZE).select(
        "post_id", "place", "category", "text"
    )


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each document to the message length limit and count the code points removed."""
    truncated = text.truncate_text(col("text"), messages.MAX_MESSAGE_LENGTH)
    removed_count = (length("text") - length(truncated)).cast("bigint")
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", truncated.alias("text"), removed_count.alias("n_cut")
    )


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace newlines with spaces in the full text of each document."""
    flattened = text.flatten_newlines(col("text")).alias("text")
    return read_table(spark, data_dir, "documents").select("doc_id", flattened)


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the deterministic uuid used to publish it."""
    documents = read_table(spark, data_dir, "documents")
    return messages.assign_document_ids(documents, "documents", ["doc_id"]).select(
        "doc_id", "uuid"
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each saved document as an untruncated message with its existing uuid."""
    return _unpack_messages(_encode_saved_documents(spark, data_dir), "first_seq")


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the saved documents to bootstrap a new consumer, then read the topic back."""
    topic = new_scratch_path(spark, "topic")
    topics.write_messages(_encode_saved_documents(spark, data_dir), topic, "saved")
    return _unpack_messages(topics.read_publications(spark, topic), "first_seq")


def _encode_saved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = read_table(spark, data_dir, "saved_docs").withColumnRenamed(
        "first_seq", "source_id"
    )
    return messages.encode_messages(saved.select("source_id", "feed", "uuid", "text"))


def _unpack_messages(published: DataFrame, id_col: str) -> DataFrame:
    return published.select(
        col("source_id").alias(id_col), "attributes.uuid", "attributes.text", "data"
    )
