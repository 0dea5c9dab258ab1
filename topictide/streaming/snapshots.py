"""Snapshots for reading the latest state of a log without scanning its full history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from topictide.operators.groups import get_latest_rows, stack
from topictide.sources.commits import (
    commit_table,
    list_partition_numbers,
    read_committed,
)


def read_latest_before(
    end_partition: int,
    read_log: Callable[[range], DataFrame],
    keys: Sequence[str],
    snapshot_dir: str,
) -> DataFrame:
    """Return each key's row with the highest `step` in the log partitions before `end_partition`.

    `read_log` reads a range of partitions, which must be immutable. Only those since the last
    snapshot in `snapshot_dir` are read, and a new snapshot is written once their row count exceeds
    that snapshot's. This keeps the rows read proportional to the result, and the total size of
    all snapshots below twice the size of the log.
    """
    empty_df = read_log(range(0))
    prefix = f"{snapshot_dir}/before"
    spark = empty_df.sparkSession
    start_partition = max(
        (n for n in list_partition_numbers(spark, prefix) if n <= end_partition),
        default=0,
    )
    snapshot = read_committed(spark, f"{prefix}={start_partition}", empty_df.schema)
    new_rows = read_log(range(start_partition, end_partition))
    latest = get_latest_rows(stack(snapshot, new_rows), keys, "step")
    if new_rows.count() <= snapshot.count():
        return latest
    commit_table(latest, f"{prefix}={end_partition}")
    return read_committed(spark, f"{prefix}={end_partition}", empty_df.schema)
