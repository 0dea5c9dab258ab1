"""Atomic, idempotent writes that are safe to interrupt and retry.

Output is written to a hidden temporary directory and committed with an atomic rename. Nothing is
overwritten or deleted: an existing directory is treated as committed, and writing it again is a
no-op. Like Spark's streaming checkpoints, this requires a file system with atomic renames and a
single writer per table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from topictide.session import resolve_hadoop_path, run_concurrently


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_partition_numbers(spark: SparkSession, prefix: str) -> list[int]:
    """Return the sorted, distinct values N of `<prefix>=N` partitions. `prefix` may be a glob."""
    fs, pattern = resolve_hadoop_path(spark, f"{prefix}=*")
    names = [status.getPath().getName() for status in fs.globStatus(pattern) or ()]
    return sorted({int(name.rpartition("=")[2]) for name in names})


def commit_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Call `write` on a temporary directory, then rename it to `path`.

    Return False without writing if `path` already exists.
    """
    if exists(spark, path):
        return False
    temp_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    write(temp_path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if exists(spark, path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise OSError(
            f"could not commit {temp_path} as {path}; is another job writing there?"
        )
    return True


def commit_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> bool:
    """Atomically write `rows` as Parquet. Return False without writing if `path` exists."""
    write = partial(rows.write.partitionBy(*partition_by).parquet, compression=codec)
    return commit_folder(rows.sparkSession, path, write)


def commit_tables(tables: Mapping[str, DataFrame], path: str) -> None:
    """Write tables as subdirectories of `path` in one atomic commit, to keep them consistent."""
    spark = next(iter(tables.values())).sparkSession

    def write_tables(temp_path: str) -> None:
        writes = [
            partial(df.write.parquet, f"{temp_path}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, *writes)

    commit_folder(spark, path, write_tables)


def append_batch(
    rows: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()
) -> bool:
    """Append a batch partition to a table. Return False without writing for a replayed batch."""
    return commit_table(rows, f"{table}/batch={batch_id}", partition_by)


def append_missing(rows: DataFrame, table: str, key: str) -> None:
    """Append the rows whose `key` is not already in the table."""
    spark = rows.sparkSession
    batch_ids = list_partition_numbers(spark, f"{table}/batch")
    if batch_ids:
        rows = find_missing_rows(rows, read_batches(spark, table, rows.schema), key)
        if rows.isEmpty():
            return
    append_batch(rows, table, max(batch_ids, default=-1) + 1)


def find_missing_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `existing`.

    Only keys within the incoming key range are read, so Parquet predicate pushdown skips most
    existing data when keys increase over time.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    existing_keys = existing.select(key).filter(col(key).between(min_key, max_key))
    return rows.join(existing_keys, key, "left_anti").select(*rows.columns)


def read_committed(
    spark: SparkSession, table: str, schema: str | StructType
) -> DataFrame:
    """Read a table's committed rows, or return an empty DataFrame before the first commit."""
    if not exists(spark, table):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(table)


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read the rows written by `append_batch`, including the `batch` partition column."""
    return read_committed(spark, table, StructType(list(schema)).add("batch", "long"))


def create_empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def commit_version(
    spark: SparkSession, table: str, write: Callable[[str], None]
) -> str:
    """Commit the next version of a table using `write`, and return that version's path."""
    version = max(list_partition_numbers(spark, f"{table}/version"), default=0) + 1
    path = f"{table}/version={version}"
    commit_folder(spark, path, write)
    return path


def write_version(
    rows: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace a table's contents by committing a new version, and read that version back."""
    spark = rows.sparkSession
    path = commit_version(spark, table, rows.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def read_latest_version(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of a table written by `write_version`."""
    versions = list_partition_numbers(spark, f"{table}/version")
    if not versions:
        raise FileNotFoundError(f"no version has been committed to {table}")
    return spark.read.parquet(f"{table}/version={versions[-1]}")
