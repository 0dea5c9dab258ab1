"""Spark session setup, reliable checkpointing, Parquet staging and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Halves the size of tables of hexadecimal ids, which Spark's default codec cannot compress.
HIGH_COMPRESSION_CODEC = "zstd"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Steps and micro-batches repeat the same plans; these let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
SQL_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`.

    SQL settings already configured by the cluster or `spark-submit` are preserved.
    """
    config = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("topictide").config(map=config).getOrCreate()
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="topictide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Materialize `df` as Parquet in the application's checkpoint directory.

    Unlike `materialize`, this enables column and partition pruning and gives the join planner
    accurate size statistics.
    """
    return write_table(df, new_staging_path(df.sparkSession), partition_by, codec)


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path, to be deleted by any enclosing `releasing_stages` block."""
    get_shared_folder(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/stage-{uuid.uuid4().hex}"
    if cleanup_stack := _CLEANUP_STACK.get():
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        cleanup_stack.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def releasing_stages() -> Iterator[None]:
    """On exit, delete only the staging directories created within this context.

    Long-running jobs wrap each step in this. Results must be persisted elsewhere before it exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back."""
    df.write.partitionBy(*partition_by).parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, phases: Sequence[Callable[[Item], None]], items: Sequence[Item]
) -> None:
    """Process items through a pipeline of concurrent phases, with one thread per phase.

    Each phase processes items in order, starting on an item once the previous phase has finished
    it. If an item fails, earlier items still run to completion.
    """

    def run_phase(
        upstream: Sequence[Future], phase: Callable[[Item], None], item: Item
    ) -> None:
        for dependency in upstream:
            dependency.result()
        phase(item)

    with ExitStack() as stack:
        pools, prev_futures = [
            stack.enter_context(ThreadPoolExecutor(1)) for _ in phases
        ], []
        for item in items:
            item_futures = []
            for index, (pool, phase) in enumerate(zip(pools, phases)):
                upstream = item_futures[-1:] + prev_futures[index : index + 1]
                target = inheritable_thread_target(spark)(run_phase)
                item_futures.append(pool.submit(target, upstream, phase, item))
            prev_futures = item_futures
    for future in prev_futures:
        future.result()
