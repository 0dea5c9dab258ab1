"""Cluster exemplars and keywords. Documents without a `cluster_id` are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    log,
)

from topictide.functions.scalars import round_for_report
from topictide.functions.text import terms
from topictide.functions.vectors import distance, vector_mean
from topictide.operators.groups import null_safe_join, get_top_rows

CLUSTER = ("feed", "cluster_id")


def filter_clustered(documents: DataFrame) -> DataFrame:
    """Return the documents that are assigned to a cluster."""
    return documents.filter(col("cluster_id").isNotNull())


def cluster_exemplars(documents: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` documents nearest to each cluster's centroid, earliest first on ties."""
    members = filter_clustered(documents)
    centroids = members.groupBy(*CLUSTER).agg(
        vector_mean(col("vector")).alias("centroid"), count("*").alias("n_documents")
    )
    with_distance = null_safe_join(members, centroids, CLUSTER).withColumn(
        "distance", round_for_report(distance(col("vector"), col("centroid")))
    )
    return get_top_rows(
        with_distance, CLUSTER, ["distance", "first_seq"], top_n
    ).select(*CLUSTER, "place", "uuid", "text", "distance", "n_documents")


def cluster_keywords(documents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each cluster's `top_n` terms, ranked by cluster-level TF-IDF within its feed.

    The `score` is occurrences * ln(1 + clusters in the feed / clusters containing the term).
    """
    members = filter_clustered(documents)
    counts = (
        members.select(*CLUSTER, explode(terms(col("text"))).alias("term"))
        .groupBy(*CLUSTER, "term")
        .agg(count("*").alias("occurrences"))
    )
    # Referencing `occurrences` gives both uses of `counts` the same plan, so the shuffle is reused.
    cluster_freq = counts.groupBy("feed", "term").agg(
        count_if(col("occurrences") > 0).alias("users")
    )
    feed_sizes = members.groupBy("feed").agg(
        count_distinct("cluster_id").alias("n_clusters")
    )
    term_stats = null_safe_join(
        counts, null_safe_join(cluster_freq, feed_sizes, ["feed"]), ["feed", "term"]
    )
    idf = log(1 + col("n_clusters") / col("users"))
    scored = term_stats.withColumn("score", round_for_report(col("occurrences") * idf))
    return get_top_rows(scored, CLUSTER, [desc("score"), "term"], top_n).select(
        *CLUSTER, "place", "term", "occurrences", "score"
    )
