"""Cluster quality and stability metrics. Pairwise metrics are computed from counts and sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    get,
    greatest,
    log,
    sqrt,
    try_divide,
    when,
)

from topictide.analytics.profiles import CLUSTER, filter_clustered
from topictide.functions.scalars import round_for_report
from topictide.functions.vectors import squared_distance, vector_mean, vector_variance
from topictide.operators.groups import commonest, null_safe_join
from topictide.operators.nearest import NeighbourSearch, SearchOptions
from topictide.operators.ordered import with_previous
from topictide.session import materialize

# Mean dissimilarities below this value are treated as zero.
_DISSIMILARITY_EPSILON = 1e-12


def cluster_silhouette(documents: DataFrame) -> DataFrame:
    """Compute each document's exact silhouette (-1 to 1) using squared Euclidean distance.

    The mean squared distance to a cluster's members equals the squared distance to their centroid
    plus their variance. Appending the radius to each centroid as an extra dimension therefore
    reduces finding the closest other cluster to a nearest-centroid search. The silhouette is null
    for feeds with only one cluster.
    """
    members = filter_clustered(documents).select(
        *CLUSTER, "uuid", "first_seq", "vector"
    )
    clusters = materialize(
        members.groupBy(*CLUSTER).agg(
            F.min("first_seq").alias("cf_id"),
            F.count("*").alias("n"),
            vector_mean(col("vector")).alias("mean"),
            vector_variance(col("vector")).alias("variance"),
        )
    )
    n = col("n")
    mean_squared_distance = squared_distance(col("vector"), col("mean")) + col(
        "variance"
    )
    points = null_safe_join(members, clusters, CLUSTER).select(
        *CLUSTER,
        "uuid",
        try_divide(n * mean_squared_distance, n - 1).alias("within"),
        array_append(col("vector").cast("array<double>"), 0.0).alias("vector"),
    )
    augmented_centroid = array_append("mean", sqrt("variance")).alias("centroid")
    search = NeighbourSearch(
        clusters.select(*CLUSTER, "cf_id", augmented_centroid),
        ["feed"],
        SearchOptions(apart="cluster_id"),
    )

    within = col("within")
    between = get("neighbours", 0)["distance"] ** 2
    max_dissimilarity = greatest(within, between)
    silhouette = (
        when(between.isNull(), None)
        .when(within.isNull() | (max_dissimilarity < _DISSIMILARITY_EPSILON), 0.0)
        .otherwise(round_for_report((between - within) / max_dissimilarity))
    )
    return search.find(points, ["uuid"]).select(
        "feed", "uuid", "cluster_id", silhouette.alias("silhouette")
    )


def cluster_label_quality(documents: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute each feed's `purity` and normalised mutual information against majority labels."""
    labels = commonest(votes, ["feed", "uuid"], "category")
    labelled = filter_clustered(documents).join(labels, ["feed", "uuid"])
    contingency = labelled.groupBy(*CLUSTER, "category").count()
    marginals = contingency.groupingSets(
        [CLUSTER, ["feed", "category"]], *CLUSTER, "category"
    ).agg(
        F.sum("count").alias("n"),
        F.max("count").alias("commonest"),
        F.sum(col("count") * log("count")).alias("joint"),
    )

    def sum_marginal(value: Column, group_col: str) -> Column:
        return F.sum(when(col(group_col).isNotNull(), value))

    n = sum_marginal(col("n"), "cluster_id")
    cluster_entropy, label_entropy = (
        log(n) - sum_marginal(col("n") * log("n"), group_col) / n
        for group_col in ("cluster_id", "category")
    )
    joint_entropy = log(n) - sum_marginal(col("joint"), "cluster_id") / n
    entropy_sum = cluster_entropy + label_entropy
    is_trivial = (F.count("cluster_id") == 1) & (F.count("category") == 1)
    nmi = when(is_trivial, 1.0).otherwise(
        2 * (entropy_sum - joint_entropy) / entropy_sum
    )
    return marginals.groupBy("feed").agg(
        n.alias("n_documents"),
        F.count("cluster_id").alias("n_clusters"),
        F.count("category").alias("n_categories"),
        round_for_report(sum_marginal(col("commonest"), "cluster_id") / n).alias(
            "purity"
        ),
        round_for_report(nmi).alias("nmi"),
    )


def step_agreement(history: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index between the labels of consecutive steps in each feed."""
    steps = with_previous(history.select("feed", "step").distinct(), ["feed"], "step")
    steps = materialize(
        steps.select(
            "feed", "step", col("previous.step").alias("previous_step")
        ).dropna()
    )
    previous_labels = history.select(
        "feed", "uuid", col("step").alias("previous_step"), col("label").alias("was")
    )
    contingency = (
        history.join(steps, ["feed", "step"])
        .join(previous_labels, ["feed", "previous_step", "uuid"])
        .groupBy("feed", "step", "was", "label")
        .count()
    )
    groupings = [
        ["feed", "step", *cols] for cols in (["was"], ["label"], ["was", "label"])
    ]
    group_sizes = contingency.groupingSets(groupings, *groupings[-1]).agg(
        F.sum("count").alias("n")
    )
    has_old = col("was").isNotNull()
    has_new = col("label").isNotNull()
    pairs = _count_pairs(col("n"))
    pair_counts = group_sizes.groupBy("feed", "step").agg(
        F.sum(when(has_old & has_new, col("n"))).alias("n_common"),
        F.sum(when(~has_new, pairs)).alias("before"),
        F.sum(when(~has_old, pairs)).alias("now"),
        F.sum(when(has_old & has_new, pairs)).alias("both"),
    )

    old_pairs = col("before")
    new_pairs = col("now")
    shared_pairs = col("both")
    expected = old_pairs.cast("double") * new_pairs / _count_pairs(col("n_common"))
    maximum = (old_pairs + new_pairs).cast("double") / 2
    ari = when(old_pairs + new_pairs == 2 * shared_pairs, 1.0).otherwise(
        (shared_pairs - expected) / (maximum - expected)
    )
    return (
        steps.join(pair_counts, ["feed", "step"], "left")
        .fillna(0)
        .select(
            "feed",
            "step",
            "previous_step",
            "n_common",
            (old_pairs - shared_pairs).cast("bigint").alias("pairs_split"),
            (new_pairs - shared_pairs).cast("bigint").alias("pairs_joined"),
            when(col("n_common") > 1, round_for_report(ari)).alias("adjusted_rand"),
        )
    )


def _count_pairs(count: Column) -> Column:
    """Return the number of unordered pairs, as a decimal to avoid 64-bit overflow."""
    decimal_count = count.cast("decimal(13,0)")
    return (decimal_count * (decimal_count - 1) / 2).cast("decimal(26,0)")
