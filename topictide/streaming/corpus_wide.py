"""Cluster a whole stream with one distributed model, updated per micro-batch or UTC day.

State is stored in tables, and every phase of a step runs as a distributed job:

    <state>/documents/batch=B/              arrivals partitioned by step, written once
    <state>/summaries/through=S             the model after step S
    <state>/assignments/through=S           each document's cluster, without text or vector
    <state>/registry/through=S/clusters     active clusters, with their ids and update counters
    <state>/registry/through=S/gains        members added to each cluster id in the step
    <target>/texts/through=S                texts that arrived in the step
    <target>/updates/through=S              one row per member of each cluster changed in the step
    <target>/quarantine/batch=B             full records of invalid arrivals, with their status

Since `seq` is unique, `first_seq` identifies a document and `last_seq` one of its versions. The
registry and the feed reference these keys, so each text is published only once, however many
updates include it.

Each step has four phases: fit the model, reassign documents, assign cluster ids and publish. Each
phase reads only committed tables and commits its own output, so an interruption never double-counts
and loses only in-progress phases. With a backlog, phases are pipelined across consecutive steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from topictide.functions.scalars import utc_day_number
from topictide.operators import tracking
from topictide.operators.fitting import to_singleton_summaries
from topictide.operators.global_fit import DEFAULT_LAYOUT, FitLayout, fit_global
from topictide.operators.groups import get_latest_rows
from topictide.operators.nearest import compute_centroids
from topictide.operators.regrouping import PLACEMENT_SCHEMA, regroup_documents
from topictide.operators.registry import ENTRY_SCHEMA, Registry
from topictide.operators.validity import is_ok, filter_invalid
from topictide.session import (
    HIGH_COMPRESSION_CODEC,
    releasing_stages,
    run_pipelined,
    write_table,
)
from topictide.settings import DEFAULT_RULE, FitRule
from topictide.sources.commits import (
    append_batch,
    commit_folder,
    commit_table,
    create_empty_table,
    list_partition_numbers,
    read_committed,
)
from topictide.sources.tables import SUMMARY_SCHEMA
from topictide.streaming.sinks import Sink

_ARRIVAL_SCHEMA = "seq bigint, uuid string, text string, vector array<double>, usable boolean, step bigint"
_UPDATE_SCHEMA = (
    "step bigint, cluster_id string, updates bigint, heading string, n_documents bigint, "
    "uuid string, first_seq bigint, last_seq bigint"
)
_TEXT_SCHEMA = "last_seq bigint, uuid string, text string"
# Per-step path template and schema for each state table.
_STATE_TABLES = {
    "summaries": ("summaries/through={}", f"{SUMMARY_SCHEMA}, moved boolean"),
    "assignments": ("assignments/through={}", PLACEMENT_SCHEMA),
    "clusters": (
        "registry/through={}/clusters",
        f"{ENTRY_SCHEMA}, label bigint, emitted boolean",
    ),
    "gains": ("registry/through={}/gains", "cluster_id string, first_seq bigint"),
}


def read_feed(spark: SparkSession, target: str) -> DataFrame:
    """Read a consumer's output feed: the full membership of the clusters changed in each `step`."""
    members = read_feed_members(spark, target)
    texts = read_feed_texts(spark, target)
    return members.join(texts.drop("uuid"), "last_seq").drop("last_seq")


def read_feed_members(spark: SparkSession, target: str) -> DataFrame:
    """Like `read_feed`, but return each member's version key, `last_seq`, instead of its text."""
    return read_committed(spark, f"{target}/updates", _UPDATE_SCHEMA).drop("through")


def read_feed_texts(spark: SparkSession, target: str) -> DataFrame:
    """Read the `uuid` and `text` for each `last_seq`.

    If the job is still running, read the members first so that every referenced text is included.
    """
    if not list_partition_numbers(spark, f"{target}/updates/through"):
        return create_empty_table(spark, _TEXT_SCHEMA)
    texts = spark.read.schema(_TEXT_SCHEMA).parquet(f"{target}/texts")
    return texts.drop("through").dropDuplicates(["last_seq"])


@dataclass(frozen=True)
class CorpusClustering:
    """Streaming consumer that maintains a corpus-wide clustering model.

    Attributes:
        spark: The Spark session.
        state: The root directory of the state tables.
        sink: The destination for cluster updates and quarantined arrivals.
        rule: The radius threshold and tie tolerance.
        daily: Run one step per UTC day of `received_at` (numbered in days since the Unix epoch)
            instead of per micro-batch. A day closes when a later day is seen or `finish` is
            called. Late rows and rows without a timestamp are assigned to the next step.
        layout: The block and round configuration for each step's fit.
    """

    spark: SparkSession
    state: str
    sink: Sink
    rule: FitRule = DEFAULT_RULE
    daily: bool = False
    layout: FitLayout = DEFAULT_LAYOUT

    def start(self, arrivals: DataFrame) -> StreamingQuery:
        """Start consuming a stream of (seq, uuid, text, vector, status)."""
        return self.sink.start(arrivals.writeStream.foreachBatch(self.take_batch))

    def run(self, arrivals: DataFrame) -> None:
        """Consume a stream until it terminates, then process the final step."""
        self.start(arrivals).awaitTermination()
        self.finish()

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch and process the steps that it completes."""
        self._land(batch_df, batch_id)
        landed_steps = self._landed_steps()
        self._take_steps(landed_steps[:-1] if self.daily else landed_steps)

    def finish(self) -> None:
        """Process all steps that have arrivals, including days that are still open."""
        self._take_steps(self._landed_steps())

    def steps(self) -> list[int]:
        """List the steps whose state is fully committed, in ascending order."""
        return list_partition_numbers(self.spark, f"{self.state}/registry/through")

    def updates(self) -> DataFrame:
        """Read the cluster updates published so far."""
        return read_feed(self.spark, self.sink.target)

    def state_table(self, name: str) -> DataFrame:
        """Read `summaries`, `assignments` or `clusters` as of the latest committed step."""
        return self._stored(name, self.steps()[-1:])

    def documents(self) -> DataFrame:
        """Return documents as of the last step with cluster id, centroid, size and update count."""
        centroids = compute_centroids(self.state_table("summaries")).withColumnRenamed(
            "cf_id", "label"
        )
        versions = self._arrivals().select(
            "uuid", col("seq").alias("last_seq"), "text", "vector"
        )
        members = self._members(self.steps()[-1:])
        return members.join(versions, ["uuid", "last_seq"]).join(centroids, "label")

    def _arrivals(self) -> DataFrame:
        landed = read_committed(self.spark, f"{self.state}/documents", _ARRIVAL_SCHEMA)
        return landed.filter("usable")

    def _stored(self, name: str, steps: Sequence[int]) -> DataFrame:
        path_template, schema = _STATE_TABLES[name]
        if not steps:
            return create_empty_table(self.spark, schema)
        paths = [f"{self.state}/{path_template.format(step)}" for step in steps]
        return self.spark.read.schema(schema).parquet(*paths)

    def _members(self, step: Sequence[int]) -> DataFrame:
        """Join a step's assignments to their clusters. Return no rows if `step` is empty."""
        clusters = self._stored("clusters", step).withColumnRenamed(
            "size", "n_documents"
        )
        assignments = self._stored("assignments", step).drop("distance", "horizon")
        return assignments.join(clusters.drop("stored"), "label")

    def _landed_steps(self) -> list[int]:
        return list_partition_numbers(
            self.spark, f"{self.state}/documents/batch=*/usable=true/step"
        )

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        day = coalesce(utc_day_number(col("received_at")), lit(0))
        step = day if self.daily else lit(batch_id)
        if fitted_steps := list_partition_numbers(
            self.spark, f"{self.state}/summaries/through"
        ):
            step = greatest(step, lit(fitted_steps[-1] + 1))
        # Write valid and invalid rows in one pass, so the encoder runs once without caching.
        invalid_record = when(~is_ok(), struct(*filter_invalid(batch_df).columns))
        flagged = batch_df.withColumns(
            {"record": invalid_record, "usable": is_ok(), "step": step}
        )
        rows = flagged.select(
            "seq", "uuid", "text", "vector", "record", "usable", "step"
        )
        append_batch(rows, f"{self.state}/documents", batch_id, ["usable", "step"])

        landed = read_committed(
            self.spark, f"{self.state}/documents/batch={batch_id}", rows.schema
        )
        quarantine = landed.filter(~col("usable")).select("record.*")
        append_batch(quarantine, f"{self.sink.target}/quarantine", batch_id)

    def _take_steps(self, steps: Sequence[int]) -> None:
        """Process the unpublished steps. `steps` must start from the stream's first step."""

        def commit_phase(
            table: str, write: Callable[[Sequence[int], int, str], None], i: int
        ) -> None:
            path = f"{self.state}/{table}/through={steps[i]}"
            with releasing_stages():
                commit_folder(self.spark, path, partial(write, steps[:i], steps[i]))

        writers = {
            "summaries": self._fit,
            "assignments": self._regroup,
            "registry": self._identify,
        }
        phases = [partial(commit_phase, *writer) for writer in writers.items()]
        published = list_partition_numbers(
            self.spark, f"{self.sink.target}/updates/through"
        )
        pending = [
            i for i, step in enumerate(steps) if not published or step > published[-1]
        ]
        run_pipelined(self.spark, [*phases, lambda i: self._publish(steps[i])], pending)

    def _fit(self, prev_steps: Sequence[int], step: int, path: str) -> None:
        new_summaries = to_singleton_summaries(
            self._arrivals().filter(col("step") == step)
        )
        prev_summaries = (
            self._stored("summaries", prev_steps[-1:]) if prev_steps else None
        )
        fit_global(
            new_summaries, self.rule, prev_summaries, self.layout
        ).changes.write.parquet(path)

    def _regroup(self, prev_steps: Sequence[int], step: int, path: str) -> None:
        arrivals = self._arrivals().filter(col("step") <= step)
        arrivals = arrivals.withColumn("is_new", col("step") == step)
        prev_assignments = self._stored("assignments", prev_steps[-1:])
        model = self._stored("summaries", [step])
        assignments = regroup_documents(
            arrivals, prev_assignments, model, self.rule.tie
        )
        assignments.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)

    def _identify(self, prev_steps: Sequence[int], step: int, path: str) -> None:
        """Assign stable ids, then write the active clusters and only their newly added members."""
        # A registry entry changes only when it is emitted, which increments its update counter.
        entry_history = (
            self._stored("clusters", prev_steps)
            .filter("emitted")
            .drop("label", "emitted")
        )
        entries = get_latest_rows(entry_history, ["cluster_id"], "updates")
        prev_members = self._stored("gains", prev_steps)
        prev_clusters = self._stored("clusters", prev_steps[-1:])
        # Every step matches every document, so use `first_seq` as a compact surrogate key for uuid.
        registry = Registry(
            [], entries, prev_members.withColumnRenamed("first_seq", "uuid")
        )
        prev_assignments, assignments = (
            self._stored("assignments", steps).withColumn("uuid", col("first_seq"))
            for steps in (prev_steps[-1:], [step])
        )
        labels = tracking.with_previous_ids(
            assignments, prev_assignments.join(prev_clusters, "label"), []
        )

        matches = tracking.count_updates(
            tracking.match_previous_clusters(labels, registry)
        )
        clusters = tracking.stabilize_cluster_ids(matches, [], lit(step))
        clusters = clusters.withColumnRenamed("n_documents", "size").select(
            *prev_clusters.columns
        )
        clusters = write_table(clusters, f"{path}/clusters")
        emitted = clusters.filter("emitted").select("label", "cluster_id")
        # A cluster that inherits an id contains all of that id's previous members, so the anti join
        # does not need `cluster_id` in its join key.
        inherited = prev_members.join(emitted, "cluster_id", "left_semi")
        new_members = assignments.join(inherited, "first_seq", "left_anti").join(
            emitted, "label"
        )
        _colocate_by_cluster(new_members).select(*prev_members.columns).write.parquet(
            f"{path}/gains"
        )

    def _publish(self, step: int) -> None:
        """Commit the step's texts first, then the updates that reference them."""
        new_arrivals = self._arrivals().filter(col("step") == step)
        texts = new_arrivals.select(col("seq").alias("last_seq"), "uuid", "text")
        members = self._members([step]).withColumn("step", lit(step).cast("bigint"))
        updates = tracking.format_updates(
            _colocate_by_cluster(members.filter("emitted"))
        )
        for name, df in (
            ("texts", texts),
            ("updates", updates.drop("label", "emitted")),
        ):
            commit_table(
                df,
                f"{self.sink.target}/{name}/through={step}",
                (),
                HIGH_COMPRESSION_CODEC,
            )


def _colocate_by_cluster(members: DataFrame) -> DataFrame:
    """Sort by cluster within partitions so repeated values compress well in later shuffles."""
    return members.sortWithinPartitions("label", "first_seq")
