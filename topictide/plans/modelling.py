"""Queries that fit, apply, merge and tune clustering models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topictide.analytics import models, related, themes
from topictide.functions.scalars import round_for_report
from topictide.operators import fitting, nearest
from topictide.operators.approximate import find_approximate_neighbours
from topictide.operators.global_fit import fit_global
from topictide.operators.validity import filter_valid
from topictide.plans.inputs import (
    create_scratch_sink,
    write_and_read_back,
    stream_arrivals,
    read_valid_arrivals,
)
from topictide.session import materialize, stage
from topictide.sources.state import FEED
from topictide.sources.tables import read_table, stream_parquet
from topictide.streaming import monitors

SWEPT_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)


def fit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit cluster summaries for each feed, processing documents in arrival order."""
    model = fitting.fit_clusters(read_valid_arrivals(spark, data_dir), FEED)
    return models.describe_model(write_and_read_back(model, "model"), FEED)


def fit_clusters_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fit each feed's saved model and report which summaries grew, moved or are new."""
    prior = read_table(spark, data_dir, "saved_features")
    model = fitting.fit_clusters(
        read_valid_arrivals(spark, data_dir), FEED, prior=prior
    )
    return models.compare_models(write_and_read_back(model, "model"), prior, FEED)


def fit_clusters_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model over all feeds in parallel and return each document's assigned summary."""
    fit = fit_global(
        stage(fitting.to_singleton_summaries(read_valid_arrivals(spark, data_dir)))
    )
    write_and_read_back(fit.model, "model")
    return fit.membership("n", models.reported_radius()).withColumnRenamed(
        "part", "seq"
    )


def merge_feed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-feed models and map each of their summaries to its global summary."""
    summaries = read_table(spark, data_dir, "saved_features")
    fit = fit_global(summaries)
    write_and_read_back(fit.model, "model")
    merged = fit.membership("n", models.reported_radius()).toDF(
        "cf_id", "merged_id", "n", "radius"
    )
    return summaries.select("cf_id", "feed").join(merged, "cf_id")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each channel's model at five radius thresholds."""
    results = models.sweep_thresholds(
        read_valid_arrivals(spark, data_dir), ["channel"], SWEPT_THRESHOLDS
    )
    results_pct = results.withColumn(
        "threshold", F.round(col("threshold") * 100).cast("int")
    )
    return results_pct.withColumnRenamed("threshold", "threshold_pct")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming document to the nearest centroid in its feed's saved model."""
    arrivals = read_valid_arrivals(spark, data_dir).select(
        "seq", "feed", "uuid", "vector"
    )
    centroids = nearest.compute_centroids(
        read_table(spark, data_dir, "saved_features"), *FEED
    )
    assigned = nearest.assign_clusters(arrivals, centroids, ["seq"], FEED)
    return assigned.withColumn("distance", round_for_report(col("distance"))).drop(
        "vector"
    )


def assign_clusters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incoming documents to any feed's summaries by approximate nearest neighbour search."""
    arrivals = read_valid_arrivals(spark, data_dir).select("seq", "vector")
    neighbours = find_approximate_neighbours(
        arrivals, read_table(spark, data_dir, "saved_features"), ["seq"]
    )
    return nearest.with_first_neighbour(neighbours).withColumn(
        "distance", round_for_report(col("distance"))
    )


def assign_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each streamed document with its two nearest topics in the frozen global model."""
    arrivals = filter_valid(stream_arrivals(spark, data_dir)).select(
        "seq", "uuid", "vector"
    )
    model = read_table(spark, data_dir, "global_features")
    return monitors.tag_arrivals(
        arrivals, model, create_scratch_sink(spark, "tagged")
    ).result()


def novel_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed documents that would create a new cluster in their feed's saved model."""
    arrivals = filter_valid(stream_arrivals(spark, data_dir)).select(
        "seq", "feed", "uuid", "vector"
    )
    model = read_table(spark, data_dir, "saved_features")
    return monitors.alert_on_novelty(
        arrivals, model, FEED, create_scratch_sink(spark, "alerts")
    ).result()


def topic_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document volume per global topic in one-day windows sliding every six hours."""
    valid_arrivals = filter_valid(stream_arrivals(spark, data_dir))
    arrivals = valid_arrivals.select("seq", "feed", "received_at", "vector")
    tagged_sink = create_scratch_sink(spark, "tagged")
    tagging_query = monitors.tag_arrivals(
        arrivals, read_table(spark, data_dir, "global_features"), tagged_sink
    )
    tagged = stream_parquet(spark, tagged_sink.target, tagging_query.result().schema)
    return monitors.monitor_topic_volume(
        tagged, create_scratch_sink(spark, "topic-volume")
    ).result()


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the global centroids by reassigning the saved documents for five iterations."""
    model = read_table(spark, data_dir, "global_features")
    return themes.refine_centroids(model, read_table(spark, data_dir, "saved_docs"))


def prune_empty_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved summary's weight and member count; write non-empty ones as a new model."""
    model = read_table(spark, data_dir, "saved_features")
    documents = read_table(spark, data_dir, "saved_docs")
    member_counts = materialize(models.count_members(model, documents, FEED))
    write_and_read_back(member_counts.filter("kept").select(*model.columns), "model")
    return member_counts.select("cf_id", "feed", "n", "n_documents", "kept")


def distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the distance from incoming documents to their global topic."""
    model = read_table(spark, data_dir, "global_features")
    return models.distance_quantiles(read_valid_arrivals(spark, data_dir), model)


def topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's topic distribution drift between saved and incoming documents."""
    return models.topic_drift(
        read_table(spark, data_dir, "saved_docs"),
        read_valid_arrivals(spark, data_dir),
        read_table(spark, data_dir, "global_features"),
    )


def group_related_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar summaries within each feed's saved model."""
    return related.group_related_summaries(
        read_table(spark, data_dir, "saved_features")
    )


def related_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar summaries in other feeds for each saved summary."""
    return related.related_clusters(read_table(spark, data_dir, "saved_features"))


def macro_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each saved summary to one of twenty macro topics."""
    return themes.macro_topics(read_table(spark, data_dir, "saved_features"))
