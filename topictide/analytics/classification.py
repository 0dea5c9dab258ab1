"""Supervised baselines for clustering: predict categories from vectors and from text."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    size,
    try_divide,
    zip_with,
)

from topictide.functions.text import terms
from topictide.operators.corpus import clean_posts
from topictide.operators.fitting import to_singleton_summaries
from topictide.operators.global_fit import fit_global
from topictide.operators.groups import commonest
from topictide.operators.nearest import assign_clusters, compute_centroids
from topictide.session import stage
from topictide.settings import FitRule

# Use a tighter threshold than for topics so that a prototype rarely spans two categories.
PROTOTYPE_RULE = FitRule(threshold=0.6)

_TERM_BUCKETS = 1 << 16
_MAX_CATEGORIES = 1024
_SMOOTHING = 0.02


def classify_documents(
    documents: DataFrame, votes: DataFrame, rule: FitRule = PROTOTYPE_RULE
) -> DataFrame:
    """Return a `predicted` category for each document, using only its vector.

    Documents with training `votes` (feed, uuid, category) are clustered into prototypes. Each
    prototype is labelled with its members' most frequent vote, which reduces label noise. Each
    document is then assigned the category of its nearest prototype.
    """
    vectors = documents.select("feed", "uuid", col("first_seq").alias("seq"), "vector")
    votes = votes.filter(col("category").isNotNull())
    labelled = stage(vectors.join(votes, ["feed", "uuid"], "left_semi"))
    fit = fit_global(to_singleton_summaries(labelled), rule)

    members = labelled.join(fit.membership().withColumnRenamed("part", "seq"), "seq")
    majority_labels = commonest(
        votes.join(members, ["feed", "uuid"]), ["cf_id"], "category"
    )
    prototypes = stage(compute_centroids(fit.model).join(majority_labels, "cf_id"))
    assigned = assign_clusters(vectors, prototypes, ["seq"])
    return assigned.select("feed", "uuid", col("category").alias("predicted"))


def classify_posts(training_posts: DataFrame, posts: DataFrame) -> DataFrame:
    """Predict each post's category with naive Bayes on the term counts of its cleaned text."""
    categories, model = _train(training_posts)
    if model is None:
        return posts.select(
            "post_id", "category", lit(None).cast("string").alias("predicted")
        )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=categories
    )
    predictions = label_decoder.transform(model.transform(_term_counts(posts)))
    return predictions.select("post_id", "category", "predicted")


def score_novelty(training_posts: DataFrame, posts: DataFrame) -> DataFrame:
    """Score each post's `novelty` as its surprisal per term under the best-fitting known category.

    Posts with no terms score 0, since they have no novel content.
    """
    _, model = _train(training_posts)
    if model is None:
        return posts.select("post_id", "category", lit(0.0).alias("novelty"))
    scored = model.setPredictionCol("").transform(_term_counts(posts))
    log_likelihoods = zip_with(
        vector_to_array(col("rawPrediction")),
        lit(model.pi.toArray()),
        lambda log_joint, log_prior: log_joint - log_prior,
    )
    surprisal = try_divide(-array_max(log_likelihoods), size("terms"))
    return scored.select(
        "post_id", "category", coalesce(surprisal, lit(0.0)).alias("novelty")
    )


def _train(posts: DataFrame) -> tuple[list[str], NaiveBayesModel | None]:
    """Return the sorted categories and a naive Bayes model, which uses 0.5 MB per category."""
    labelled = posts.filter(col("category").isNotNull())
    if labelled.isEmpty():
        return [], None
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(labelled)
    if len(indexer_model.labels) > _MAX_CATEGORIES:
        raise ValueError(
            f"a model for over {_MAX_CATEGORIES} categories is too large to share"
        )
    counts = _term_counts(indexer_model.transform(labelled))
    return indexer_model.labels, NaiveBayes(
        smoothing=_SMOOTHING, probabilityCol=""
    ).fit(counts)


def _term_counts(posts: DataFrame) -> DataFrame:
    tokenized = clean_posts(posts).withColumn("terms", terms(col("text")))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_TERM_BUCKETS
    )
    return hashing_tf.transform(tokenized)
