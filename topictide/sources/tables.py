"""Schemas and readers for the input tables, stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Vector dimension of the stored embeddings and summaries.
DIMENSION = 64

SUMMARY_SCHEMA = "cf_id bigint, n bigint, linear_sum array<double>, squared_sum double"

SCHEMAS = {
    "posts": "post_id bigint, category string, split_name string, text string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "messages": (
        "seq bigint, message_id bigint, feed string, channel string, publish_time timestamp, "
        "received_at timestamp, data binary, attributes map<string,string>"
    ),
    "embedded_docs": (
        "seq bigint, feed string, channel string, received_at timestamp, uuid string, "
        "text string, embedding array<float>"
    ),
    "saved_docs": (
        "first_seq bigint, feed string, uuid string, text string, vector array<float>, "
        "cluster_id string"
    ),
    "saved_features": f"feed string, {SUMMARY_SCHEMA}",
    "saved_registry": (
        "cluster_id string, feed string, stored_order bigint, updates bigint, members array<string>"
    ),
    "global_features": SUMMARY_SCHEMA,
    "model_labels": "first_seq bigint, feed string, uuid string, model_label bigint",
    "label_history": "feed string, step bigint, uuid string, first_seq bigint, model_label bigint",
    "update_log": (
        "cluster_id string, feed string, step bigint, emitted_at timestamp, updates bigint, "
        "documents array<struct<uuid:string,text:string>>"
    ),
    "doc_labels": "uuid string, feed string, category string, split_name string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory as a stream."""
    return stream_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or all files arriving under a directory, oldest first."""
    # The file source treats a plain path as a directory, but a glob can also match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{parent}{separator}{{{name}}}")
