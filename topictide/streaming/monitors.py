"""Streaming monitors for messages, arrivals and cluster updates. Late rows are never dropped."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    get,
    lag,
    unix_micros,
    window,
)

from topictide.functions.scalars import round_for_report
from topictide.functions.vectors import radius, summary_variance
from topictide.operators.messages import decode_messages
from topictide.operators.nearest import (
    NeighbourSearch,
    SearchOptions,
    compute_centroids,
    with_first_neighbour,
)
from topictide.operators.validity import is_ok
from topictide.settings import DEFAULT_RULE, FitRule
from topictide.sources.commits import append_batch, create_empty_table, read_batches
from topictide.streaming.repeats import count_rows_and_distinct, deduplicate_stream
from topictide.streaming.sinks import RunningJob, Sink, upsert_stream

BURST_GAP = timedelta(minutes=30)


def tag_arrivals(arrivals: DataFrame, model: DataFrame, sink: Sink) -> RunningJob:
    """Replace each arrival's `vector` with its topic in a static model, and append it to a table.

    `cf_id` and `distance` describe the nearest summary, and `second_cf_id` is the second nearest.
    `margin` is the difference between their distances and indicates assignment confidence.
    """
    search = NeighbourSearch(compute_centroids(model), wanted=SearchOptions(count=2))
    nearest = get("neighbours", 0)
    second_nearest = get("neighbours", 1)
    tags = {
        "cf_id": nearest["cf_id"],
        "distance": round_for_report(nearest["distance"]),
        "second_cf_id": second_nearest["cf_id"],
        "margin": round_for_report(second_nearest["distance"] - nearest["distance"]),
    }

    def tag_batch(batch_df: DataFrame) -> DataFrame:
        return (
            search.find(batch_df, ["seq"])
            .withColumns(tags)
            .drop("vector", "neighbours")
        )

    return _append_each_batch(arrivals, tag_batch, sink)


def alert_on_novelty(
    arrivals: DataFrame,
    model: DataFrame,
    keys: Sequence[str],
    sink: Sink,
    rule: FitRule = DEFAULT_RULE,
) -> RunningJob:
    """Append to a table the arrivals that would create a new summary in their key's static model.

    `radius_after` is the radius that the nearest summary, `cf_id`, would have with the arrival.
    Both are null where the key has no model.
    """
    centroids = compute_centroids(
        model, *keys, "n", summary_variance().alias("variance")
    )
    search = NeighbourSearch(centroids, keys, SearchOptions(tie=rule.tie))
    n = col("n")
    radius_after = radius(
        n / (n + 1) * (col("variance") + col("distance") ** 2 / (n + 1))
    )

    def find_novel_arrivals(batch_df: DataFrame) -> DataFrame:
        return (
            with_first_neighbour(search.find(batch_df, ["seq"]))
            .withColumn("radius_after", radius_after)
            .filter(col("cf_id").isNull() | (col("radius_after") > rule.threshold))
            .drop("vector", "n", "variance", "distance")
        )

    return _append_each_batch(arrivals, find_novel_arrivals, sink)


def _append_each_batch(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: Sink
) -> RunningJob:
    """Apply a transformation that may shuffle to each micro-batch, and append its result."""
    spark = df.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch_df), sink.target, batch_id)

    def read_output() -> DataFrame:
        schema = transform(create_empty_table(spark, df.schema)).schema
        return read_batches(spark, sink.target, schema).drop("batch")

    return RunningJob(sink.start(df.writeStream.foreachBatch(write_batch)), read_output)


def monitor_topic_volume(
    tagged: DataFrame,
    sink: Sink,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> RunningJob:
    """Count rows and distinct feeds in the output of `tag_arrivals` by topic and sliding window."""
    window_start = window("received_at", window_duration, slide_duration)[
        "start"
    ].alias("window_start")
    keys = ["window_start", "cf_id"]
    counts = count_rows_and_distinct(
        tagged.select(window_start, "cf_id", "feed"), keys, "feed"
    )
    metrics = counts.withColumnsRenamed(
        {"n_rows": "n_arrivals", "n_distinct": "n_feeds"}
    )
    return upsert_stream(metrics, keys, sink)


def watch_throughput(messages: DataFrame, sink: Sink) -> RunningJob:
    """Track total, distinct and invalid deliveries and maximum lag per feed and publish hour."""
    deliveries = decode_messages(messages).select(
        "feed",
        window("publish_time", "1 hour")["start"].alias("hour_start"),
        "message_id",
        (~is_ok()).alias("invalid"),
        (unix_micros("received_at") - unix_micros("publish_time")).alias("lag_us"),
    )
    keys = ["feed", "hour_start"]
    counts = count_rows_and_distinct(
        deliveries,
        keys,
        "message_id",
        count_if("invalid").alias("n_invalid"),
        F.max("lag_us").alias("max_lag_us"),
    )
    metrics = counts.withColumnsRenamed(
        {"n_rows": "n_deliveries", "n_distinct": "n_messages"}
    )
    return upsert_stream(metrics, keys, sink)


def watch_bursts(
    updates: DataFrame, sink: Sink, gap: timedelta = BURST_GAP
) -> RunningJob:
    """Sessionise each cluster's emissions into bursts separated by inactivity longer than `gap`.

    Session windows would need a watermark and drop late rows. Instead, the stream aggregates
    tumbling windows (slots) of length `gap`, which can never span two bursts, and merges them on
    read. A cluster has at most one row per slot, regardless of its update rate.
    """
    gap_micros = gap // timedelta(microseconds=1)
    size = F.size("documents").cast("bigint").alias("size")
    emissions = updates.select("feed", "cluster_id", "step", "emitted_at", size)
    slots = (
        deduplicate_stream(emissions, ["cluster_id", "step"])
        .groupBy(
            "feed",
            "cluster_id",
            floor(unix_micros("emitted_at") / gap_micros).alias("slot"),
        )
        .agg(
            F.min("emitted_at").alias("started_at"),
            F.max("emitted_at").alias("ended_at"),
            count("*").alias("n_emissions"),
            F.max("step").alias("last_step"),
            F.max("size").alias("largest"),
        )
    )
    job = upsert_stream(slots, ["cluster_id", "slot"], sink)
    return RunningJob(
        job.query, lambda: _merge_slots_into_bursts(job.read(), gap_micros)
    )


def _merge_slots_into_bursts(slots: DataFrame, gap_micros: int) -> DataFrame:
    cluster_window = Window.partitionBy("cluster_id").orderBy("slot")
    idle_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(cluster_window)
    )
    return (
        slots.withColumn("opens", idle_micros > gap_micros)
        .withColumn("burst", count_if("opens").over(cluster_window))
        .groupBy("cluster_id", "feed", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_emissions").alias("n_emissions"),
            F.max("last_step").alias("last_step"),
            F.max("largest").alias("largest"),
        )
        .drop("burst")
    )
