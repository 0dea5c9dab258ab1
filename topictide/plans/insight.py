"""Queries for cluster profiling, cluster quality metrics and classifier comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topictide.analytics import classification, maps, profiles, quality
from topictide.operators.corpus import (
    TEST_CATEGORIES,
    TRAIN_CATEGORIES,
    select_categories,
)
from topictide.sources.tables import read_table


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three documents in each cluster that are closest to its centroid."""
    return profiles.cluster_exemplars(read_table(spark, data_dir, "saved_docs"))


def cluster_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top five terms by TF-IDF score within its feed."""
    return profiles.cluster_keywords(read_table(spark, data_dir, "saved_docs"))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each document."""
    return quality.cluster_silhouette(read_table(spark, data_dir, "saved_docs"))


def cluster_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each feed's clusters against the manual labels."""
    labels = read_table(spark, data_dir, "doc_labels")
    return quality.cluster_label_quality(
        read_table(spark, data_dir, "saved_docs"), labels
    )


def map_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the saved documents onto their first two principal components."""
    projected = maps.project_documents(read_table(spark, data_dir, "saved_docs"))
    return projected.select("feed", "uuid", "cluster_id", "x", "y")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each saved document's category using manual labels from the training split."""
    labels = _filter_split(read_table(spark, data_dir, "doc_labels"), "train")
    return classification.classify_documents(
        read_table(spark, data_dir, "saved_docs"), labels
    )


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test post's category with a classifier fitted on the training posts."""
    posts = read_table(spark, data_dir, "posts")
    return classification.classify_posts(
        _filter_split(posts, "train"), _filter_split(posts, "test")
    )


def detect_unseen_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute novelty scores for test posts from five categories, one held out from training."""
    posts = read_table(spark, data_dir, "posts")
    return classification.score_novelty(
        select_categories(posts, TRAIN_CATEGORIES, "train"),
        select_categories(posts, TEST_CATEGORIES, "test"),
    )


def _filter_split(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(col("split_name") == name)
