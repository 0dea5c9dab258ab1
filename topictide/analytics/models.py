"""Model inspection, tuning and compaction, plus outlier and drift metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log2,
    percentile_approx,
    try_divide,
    when,
)

from topictide.functions.scalars import round_for_report
from topictide.functions.vectors import distance, radius, summary_mean, summary_variance
from topictide.operators.fitting import fit_thresholds
from topictide.operators.groups import null_safe_join
from topictide.operators.nearest import assign_clusters, compute_centroids

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def reported_radius() -> Column:
    """Return the summary's `radius` as a column, rounded for reporting."""
    return round_for_report(radius(summary_variance())).alias("radius")


def describe_model(model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each summary's size, `centroid` and `radius`."""
    return model.select(
        "cf_id", *keys, "n", summary_mean().alias("centroid"), reported_radius()
    )


def compare_models(
    model: DataFrame, prior_model: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each summary's growth since `prior_model` and its centroid `shift` (null if new)."""
    prior_centroids = compute_centroids(prior_model, *keys, col("n").alias("n_before"))
    return null_safe_join(model, prior_centroids, [*keys, "cf_id"], "left").select(
        *keys,
        "cf_id",
        "n",
        (col("n") - coalesce("n_before", lit(0))).alias("n_added"),
        reported_radius(),
        round_for_report(distance(summary_mean(), col("centroid"))).alias("shift"),
    )


def sweep_thresholds(
    arrivals: DataFrame, keys: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Fit a model per key and threshold, and report its summary counts, sizes and RMS error."""
    mean_squared_error = F.sum(col("n") * summary_variance()) / F.sum("n")
    return (
        fit_thresholds(arrivals, keys, thresholds)
        .groupBy(*keys, "threshold")
        .agg(
            count("*").alias("n_summaries"),
            count_if(col("n") == 1).alias("n_singletons"),
            F.max("n").alias("largest"),
            round_for_report(radius(mean_squared_error)).alias("rms_error"),
        )
    )


def count_members(
    model: DataFrame, documents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the documents nearest to each summary as `n_documents`; flag non-empty ones as `kept`.

    The count can differ from `n`, which is never decremented when documents are reassigned.
    """
    vectors = documents.select(*keys, "uuid", "vector")
    assigned = assign_clusters(vectors, compute_centroids(model, *keys), ["uuid"], keys)
    sizes = assigned.groupBy(*keys, "cf_id").agg(count("*").alias("n_documents"))
    with_counts = null_safe_join(model, sizes, [*keys, "cf_id"], "left").fillna(
        {"n_documents": 0}
    )
    return with_counts.withColumn("kept", col("n_documents") > 0)


def distance_quantiles(arrivals: DataFrame, model: DataFrame) -> DataFrame:
    """Estimate arrival-to-centroid distance quantiles per summary, for use as outlier cut-offs."""
    quantiles = percentile_approx(
        "distance", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        assign_clusters(
            arrivals.select("seq", "vector"), compute_centroids(model), ["seq"]
        )
        .filter(col("cf_id").isNotNull())
        .groupBy("cf_id")
        .agg(
            count("*").alias("n_arrivals"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def topic_drift(
    documents: DataFrame, arrivals: DataFrame, model: DataFrame
) -> DataFrame:
    """Measure topic drift between each feed's stored documents and arrivals under a shared model.

    `divergence` is the Jensen-Shannon divergence of the two topic distributions, in bits.
    `distance_change` is the mean centroid distance of arrivals minus that of stored documents.
    """
    is_new = col("is_new")
    vectors = documents.select("feed", col("first_seq").alias("seq"), "vector")
    vectors = vectors.withColumn("is_new", lit(False)).unionByName(
        arrivals.select("feed", "seq", "vector", lit(True).alias("is_new"))
    )
    topic_stats = (
        assign_clusters(vectors, compute_centroids(model), ["is_new", "seq"])
        .groupBy("feed", "cf_id")
        .agg(
            count_if(~is_new).alias("old"),
            count_if(is_new).alias("new"),
            F.sum(when(~is_new, col("distance"))).alias("old_distance"),
            F.sum(when(is_new, col("distance"))).alias("new_distance"),
        )
    )
    # After aggregation, each feed's window partition has at most one row per topic.
    probabilities = [
        try_divide(side, F.sum(side).over(Window.partitionBy("feed")))
        for side in ("old", "new")
    ]
    mixture = (probabilities[0] + probabilities[1]) / 2
    kl_terms = [
        when(p == 0, 0.0).otherwise(p * log2(p / mixture)) for p in probabilities
    ]
    mean_distances = [
        try_divide(F.sum(f"{side}_distance"), F.sum(side)) for side in ("old", "new")
    ]
    return (
        topic_stats.withColumn("bits", (kl_terms[0] + kl_terms[1]) / 2)
        .groupBy("feed")
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            round_for_report(F.sum("bits")).alias("divergence"),
            round_for_report(mean_distances[1] - mean_distances[0]).alias(
                "distance_change"
            ),
        )
    )
