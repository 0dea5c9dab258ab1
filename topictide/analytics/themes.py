"""Full-dataset k-means (Lloyd's algorithm) for refining centroids and learning broad themes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    struct,
    when,
)

from topictide.functions.scalars import round_for_report
from topictide.functions.vectors import distance, summary_mean, vector_mean
from topictide.kernels.arrow import to_lists, to_matrix
from topictide.kernels.kmeans import fit_kmeans
from topictide.operators.cells import deterministic_uniform
from topictide.operators.nearest import assign_clusters, compute_centroids
from topictide.session import materialize

_SAMPLE_PER_THEME = 100
_SAMPLE_PASSES = 50
# Themes have converged once a pass would reassign at most this fraction of the summaries.
_CONVERGENCE_FRACTION = 0.02


def refine_centroids(
    model: DataFrame, documents: DataFrame, n_passes: int = 5
) -> DataFrame:
    """Reassign all documents and recompute the centroids to remove the effect of arrival order.

    Returns:
        One row per `cf_id`, with `n_documents` from the last pass, the `centroid` and its total
        `shift`. Centroids with no assigned documents are left unchanged.
    """
    vectors = documents.select("first_seq", "vector")
    centroids = compute_centroids(
        model, summary_mean().alias("start"), lit(0).alias("n_documents")
    )
    for _ in range(n_passes):
        centroid_updates = (
            assign_clusters(
                vectors, centroids.select("cf_id", "centroid"), ["first_seq"]
            )
            .groupBy("cf_id")
            .agg(count("*").alias("received"), vector_mean(col("vector")).alias("mean"))
        )
        centroids = materialize(
            centroids.join(centroid_updates, "cf_id", "left").select(
                "cf_id",
                coalesce("received", lit(0)).alias("n_documents"),
                coalesce("mean", "centroid").alias("centroid"),
                "start",
            )
        )
    shift = round_for_report(distance(col("centroid"), col("start")))
    return centroids.withColumn("shift", shift).drop("start")


def macro_topics(
    summaries: DataFrame, n_themes: int = 20, most_passes: int = 200
) -> DataFrame:
    """Cluster the summary means of all feeds into `n_themes` themes by k-means, weighted by `n`.

    Returns:
        One row per summary, with its `theme_id` (the lowest `cf_id` in the theme) and its
        `distance` to the theme's centroid.

    Raises:
        RuntimeError: The themes did not converge within `most_passes` passes.
    """
    points = summaries.select(
        col("cf_id").alias("summary"), "feed", "n", summary_mean().alias("vector")
    )

    def assign_themes(df: DataFrame, themes: DataFrame) -> DataFrame:
        assigned = assign_clusters(df, themes.select("cf_id", "centroid"), ["summary"])
        return materialize(assigned)

    next_members = assign_themes(points, _initialize_themes(points, n_themes))
    for _ in range(most_passes):
        members = next_members.drop("was", "distance")
        themes = materialize(
            members.groupBy("cf_id").agg(
                F.min("summary").alias("theme_id"),
                vector_mean(col("vector"), col("n")).alias("centroid"),
            )
        )
        next_members = assign_themes(members.withColumnRenamed("cf_id", "was"), themes)
        reassigned_fraction = next_members.agg(
            avg((col("cf_id") != col("was")).cast("int"))
        ).first()[0]
        if (reassigned_fraction or 0) <= _CONVERGENCE_FRACTION:
            break
        next_members = reseed_themes(next_members)
    else:
        raise RuntimeError(f"the themes have not settled after {most_passes} passes")
    # Safe to broadcast: there are at most `n_themes` rows.
    return members.join(broadcast(themes), "cf_id").select(
        col("summary").alias("cf_id"),
        "feed",
        "theme_id",
        round_for_report(distance(col("vector"), col("centroid"))).alias("distance"),
    )


def reseed_themes(assigned: DataFrame) -> DataFrame:
    """Reseed each empty theme with the former member that is farthest from its new centroid.

    `assigned` has each `summary`, its previous theme (`was`), and its new `cf_id` and `distance`.
    """
    farthest = max_by("summary", struct("distance", "summary")).alias("summary")
    while True:
        non_empty = assigned.select(col("cf_id").alias("was")).distinct()
        seeds = (
            assigned.groupBy("was")
            .agg(farthest)
            .join(non_empty, "was", "left_anti")
            .collect()
        )
        if not seeds:
            return assigned
        is_seed = col("summary").isin([row.summary for row in seeds])
        theme = when(is_seed, col("was")).otherwise(col("cf_id"))
        assigned = assigned.withColumn("cf_id", theme)


def _initialize_themes(points: DataFrame, n_themes: int) -> DataFrame:
    """Fit initial centroids on a bounded sample of distinct points, favouring higher weights."""
    distinct_points = materialize(points.groupBy("vector").agg(F.sum("n").alias("n")))
    n_points, total_weight = distinct_points.agg(count("*"), F.sum("n")).first()
    importance = 1 / (n_points or 1) + col("n") / (total_weight or 1)
    sample_prob = least(n_themes * _SAMPLE_PER_THEME * importance, lit(1.0))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("ticket")
        weights = sample["weight"].to_numpy()
        centroids = fit_kmeans(
            to_matrix(sample["vector"]), weights, n_themes, _SAMPLE_PASSES
        )
        return pa.table(
            {"cf_id": np.arange(len(centroids)), "centroid": to_lists(centroids)}
        )

    return materialize(
        distinct_points.withColumns(
            {
                "ticket": deterministic_uniform(col("vector")),
                "weight": col("n") / sample_prob,
            }
        )
        .filter(col("ticket") <= sample_prob)
        .groupBy()
        .applyInArrow(fit_centroids, "cf_id bigint, centroid array<double>")
    )
