"""Helpers that limit the disk and memory usage of large shuffles and joins."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from topictide.session import stage
from topictide.settings import Limits

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Upper bound on the size of a fixed-width key in a broadcast hash table.
_KEY_BYTES = 128
# Creating and opening a file costs more than reshuffling this many narrow rows.
_FILE_ROWS = 2_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action.

    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def stage_and_release_shuffles(
    df: DataFrame, estimated_rows: float = math.inf
) -> DataFrame:
    """Stage `df` in the shared folder and clean up its upstream shuffle files.

    `estimated_rows` is a size hint for narrow tables. If it is too small to justify one file per
    shuffle partition, the result is computed as usual but written as one file per core.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = get_shuffle_partitions(spark)
    if num_cores < num_partitions and estimated_rows < num_partitions * _FILE_ROWS:
        df = df.repartition(num_cores)
    with freeing_shuffles(spark):
        return stage(df)


def semi_join_on_key(df: DataFrame, staged_df: DataFrame, join_key: str) -> DataFrame:
    """Semi-join to a staged table on a fixed-width key, broadcasting if its row count is small."""
    keys = staged_df.select(join_key).distinct()
    can_broadcast = (
        staged_df.count() * _KEY_BYTES <= Limits.of(df.sparkSession).broadcast_bytes
    )
    return df.join(broadcast(keys) if can_broadcast else keys, join_key, "left_semi")
