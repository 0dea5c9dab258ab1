"""Input readers and scratch output helpers shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topictide.encoders import BigramEncoder
from topictide.operators.embedding import normalize_embeddings
from topictide.operators.validity import filter_valid
from topictide.session import new_scratch_path
from topictide.sources.commits import write_version
from topictide.sources.tables import DIMENSION, read_table, stream_table
from topictide.streaming.sinks import Sink

# For jobs that must assign every text to a cluster, including empty strings.
NONZERO_ENCODER = BigramEncoder(never_zero=True)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all incoming embedded documents, adding a validation `status` and unit `vector`."""
    return normalize_embeddings(read_table(spark, data_dir, "embedded_docs"), DIMENSION)


def read_valid_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming documents that have valid embeddings."""
    return filter_valid(read_arrivals(spark, data_dir))


def stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all incoming embedded documents, adding a validation `status` and unit `vector`."""
    return normalize_embeddings(
        stream_table(spark, data_dir, "embedded_docs"), DIMENSION
    )


def create_scratch_sink(spark: SparkSession, purpose: str) -> Sink:
    """Create a sink in a new scratch directory that processes available data and then stops."""
    return Sink(new_scratch_path(spark, purpose))


def write_and_read_back(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new scratch directory and return the stored table."""
    return write_version(df, new_scratch_path(df.sparkSession, purpose))
