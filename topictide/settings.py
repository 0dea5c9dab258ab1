"""Clustering parameters and the size limits at which operators switch execution strategy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FitRule:
    """Parameters for assigning a vector to a cluster summary.

    Attributes:
        threshold: Maximum root-mean-square radius of a summary.
        tie: Distances within this tolerance of the minimum are tied. Ties go to the oldest summary.
    """

    threshold: float = 0.7
    tie: float = 0.0

    def __post_init__(self) -> None:
        if not self.threshold > 0 or not self.tie >= 0:
            raise ValueError(
                f"threshold must be positive and tie must not be negative: {self}"
            )


DEFAULT_RULE = FitRule()

# Hashed count vectors are often equidistant from several centroids.
TEXT_RULE = FitRule(tie=1e-9)

_LIMIT_SETTINGS = {
    "task_rows": "spark.topictide.taskRows",
    "broadcast_bytes": "spark.topictide.broadcastBytes",
}


@dataclass(frozen=True)
class Limits:
    """Task and broadcast size limits. These affect execution plans, never results.

    Attributes:
        task_rows: A key with more rows than this is split across tasks.
        broadcast_bytes: A model larger than this is shuffled in tiles instead of broadcast.
    """

    task_rows: int = 100_000
    broadcast_bytes: int = 128 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.task_rows < 1:
            raise ValueError(f"a task needs at least one row: {self}")

    @property
    def tile_rows(self) -> int:
        """Number of rows per tile when a task compares the rows of two tiles pairwise."""
        return max(self.task_rows // 4, 1)

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session's `spark.topictide.*` settings."""
        overrides = {
            field: spark.conf.get(key, None) for field, key in _LIMIT_SETTINGS.items()
        }
        return cls(
            **{
                field: int(value)
                for field, value in overrides.items()
                if value is not None
            }
        )
