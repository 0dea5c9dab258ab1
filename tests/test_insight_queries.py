"""Test silhouette scores against pairwise distances, and classifiers against held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support.brute_force import extract_authored_text
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
)
from topictide.analytics.maps import project_documents
from topictide.operators.corpus import TEST_CATEGORIES
from topictide.plans import insight


@pytest.mark.also_split
def test_cluster_silhouette(spark, data):
    documents = [
        row for row in data.rows("saved_docs") if row["cluster_id"] is not None
    ]
    for rows in group_rows(documents, "feed").values():
        clusters = {
            cluster_id: np.array([row["vector"] for row in members])
            for cluster_id, members in group_rows(rows, "cluster_id").items()
        }
        for row in rows:
            row["silhouette"] = silhouette(row["vector"], row["cluster_id"], clusters)
    actual = insight.cluster_silhouette(spark, data.path)
    assert_same_rows(
        collect_rows(actual),
        select_columns(documents, "feed", "uuid", "cluster_id", "silhouette"),
    )


def silhouette(vector, cluster_id, clusters):
    distance_sums = {
        key: np.sum((members - vector) ** 2) for key, members in clusters.items()
    }
    if len(clusters) == 1:
        return None
    if len(clusters[cluster_id]) == 1:
        return 0.0
    within = distance_sums.pop(cluster_id) / (len(clusters[cluster_id]) - 1)
    between = min(total / len(clusters[key]) for key, total in distance_sums.items())
    return (
        0.0
        if max(within, between) < 1e-12
        else (between - within) / max(within, between)
    )


def required_accuracy(n_training, thresholds):
    return max(
        (accuracy for size, accuracy in thresholds.items() if n_training >= size),
        default=0,
    )


@pytest.mark.also_split
def test_classify_documents(spark, data):
    actual = collect_rows(insight.classify_documents(spark, data.path))
    documents = data.rows("saved_docs")
    assert_same_rows(
        select_columns(actual, "feed", "uuid"),
        select_columns(documents, "feed", "uuid"),
    )
    predicted = {(row["feed"], row["uuid"]): row["predicted"] for row in actual}
    by_vector = {
        (tuple(row["vector"]), predicted[row["feed"], row["uuid"]]) for row in documents
    }
    assert len(by_vector) == len(dict(by_vector))

    labels = [
        {**label, "predicted": predicted[label["feed"], label["uuid"]]}
        for label in data.rows("doc_labels")
        if label["category"] is not None and (label["feed"], label["uuid"]) in predicted
    ]
    splits = group_rows(labels, "split_name")
    assert set(predicted.values()) <= {label["category"] for label in splits["train"]}
    accuracy = np.mean(
        [label["category"] == label["predicted"] for label in splits["test"]]
    )
    assert accuracy >= required_accuracy(len(splits["train"]), {50: 0.6, 1000: 0.8})


def assert_depends_on_text_alone(rows, posts, column):
    assert_same_rows(
        select_columns(rows, "post_id", "category"),
        select_columns(posts, "post_id", "category"),
    )
    texts = {
        post["post_id"]: extract_authored_text(post["text"] or "") for post in posts
    }
    predictions = {(texts[row["post_id"]], row[column]) for row in rows}
    assert len(predictions) == len(dict(predictions))


def test_classify_posts(spark, data):
    actual = collect_rows(insight.classify_posts(spark, data.path))
    splits = group_rows(data.rows("posts"), "split_name")
    assert_depends_on_text_alone(actual, splits["test"], "predicted")
    train_labels = [
        post["category"] for post in splits["train"] if post["category"] is not None
    ]
    assert {row["predicted"] for row in actual} <= set(train_labels)
    correct = [
        row["predicted"] == row["category"]
        for row in actual
        if row["category"] is not None
    ]
    assert np.mean(correct) >= required_accuracy(
        len(train_labels), {100: 0.5, 2000: 0.7}
    )


def test_detect_unseen_category(spark, data):
    actual = collect_rows(insight.detect_unseen_category(spark, data.path))
    test_posts = group_rows(data.rows("posts"), "split_name")["test"]
    posts = [post for post in test_posts if post["category"] in TEST_CATEGORIES]
    assert_depends_on_text_alone(actual, posts, "novelty")
    scores = np.array([row["novelty"] for row in actual], float)
    assert np.isfinite(scores).all()
    is_unseen = np.array([row["category"] == "comp.graphics" for row in actual])
    if is_unseen.sum() >= 5:
        assert (
            np.mean(np.sign(scores[is_unseen, None] - scores[~is_unseen]) + 1) / 2
            >= 0.75
        )


@pytest.mark.parametrize(
    "query", [insight.classify_posts, insight.detect_unseen_category]
)
def test_text_classifiers_return_same_rows_under_low_size_limits(
    spark, invented, limits, query
):
    baseline = collect_rows(query(spark, invented.path))
    limits(taskRows=8, broadcastBytes=256)
    assert_same_rows(collect_rows(query(spark, invented.path)), baseline)


def test_map_documents(spark, data):
    documents = data.rows("saved_docs")
    vectors = np.array([row["vector"] for row in documents])
    centred = vectors - vectors.mean(axis=0)
    for column, component in zip("xy", np.linalg.svd(centred, full_matrices=False)[2]):
        for row, value in zip(
            documents, centred @ component * np.sign(max(component, key=abs))
        ):
            row[column] = float(value)
    actual = insight.map_documents(spark, data.path)
    assert_same_rows(collect_rows(actual), select_columns(documents, *actual.columns))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_zero_variance_documents_project_to_origin(spark, count):
    identical_df = spark.range(count).withColumn("vector", lit([0.6, 0.8, 0.0]))
    assert (
        project_documents(identical_df).select("x", "y").collect() == [(0, 0)] * count
    )
