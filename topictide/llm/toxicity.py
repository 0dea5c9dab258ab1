"""Toxicity scoring with weak supervision.

Labeling functions based on lexicons and regexes vote on every document. Manual labels, if given,
are used to learn additional corpus-specific lexicons. A label model estimates the accuracies and
correlations of the labeling functions and assigns each document a probabilistic label. Logistic
regression on words and stems is trained on these labels, so it also learns terms that no labeling
function covers (Ratner et al., Snorkel: Rapid Training Data Creation with Weak Supervision, 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from topictide.kernels.arrow import to_list_array
from topictide.llm.columns import text_or_empty, uniform_hash, with_outputs
from topictide.llm.label_model import LabelModel, fit_label_model
from topictide.llm.shuffles import stage_and_release_shuffles
from topictide.llm.tasks import make_batch_udf
from topictide.llm.terms import select_predictive_terms, compute_term_frequencies
from topictide.llm.voters import DEFAULT_LABELING_FUNCTIONS, LabelingFunctions

# Minimum (evidence, precision) for a term in each lexicon learned from manual labels.
_LEARNED_LEXICONS = {"certain": (14, 0.9), "likely": (10, 0.75), "possible": (6, 0.5)}
_MIN_EVIDENCE = 6
_PENALTY, _MOST_PASSES = 0.3, 25
_MAX_LABELING_FUNCTIONS = 63
_MAX_VOTE_PATTERNS = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on term frequencies, with the labeling functions used to train it."""

    vocabulary: Sequence[str]
    weights: np.ndarray
    intercept: float
    voters: LabelingFunctions
    label_model: LabelModel


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: LabelingFunctions = DEFAULT_LABELING_FUNCTIONS,
    sample_rows: int = 30_000,
    max_terms: int = 8_192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on `documents` and optional manual `labels` (the ID column and `toxic`, 0 or 1).

    The label model is fitted on the votes for all documents. At most `sample_rows` labels are used,
    and the classifier is trained on about that many documents and `max_terms` terms. Labels and
    documents are sampled by hash. Multiple labels for an ID are averaged, and label rows with a null
    label or ID are ignored. Null texts are treated as empty. With no usable training data, the
    model predicts every text as non-toxic.
    """
    texts = documents.select(
        col(id_col).alias("id"), _to_valid_utf8(text_col).alias("text")
    )
    texts = _with_manual_labels(texts, labels, id_col, sample_rows)
    labeling_functions = _with_learned_lexicons(
        labeling_functions, texts.where(col("target").isNotNull()), max_terms
    )
    if len(labeling_functions.names) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"there may be {_MAX_LABELING_FUNCTIONS} voters, not {len(labeling_functions.names)}"
        )
    vote_mask = make_batch_udf(texts.sparkSession, labeling_functions.vote, "bigint")(
        col("text")
    )
    label_model, n_documents = _fit_label_model(
        texts.withColumn("ballot", vote_mask), labeling_functions
    )

    def compute_posterior(vote_masks: pa.Int64Array) -> np.ndarray:
        return label_model.posterior(labeling_functions.unpack(vote_masks.to_numpy()))

    soft_label = make_batch_udf(texts.sparkSession, compute_posterior, "double")(
        vote_mask
    )
    sample = texts.where(uniform_hash("id", "text") * n_documents < sample_rows)
    sample = stage_and_release_shuffles(
        _deduplicate_texts(sample).withColumn("target", coalesce("target", soft_label))
    )
    candidates = select_predictive_terms(sample, label_model.prior, max_terms)
    predictive_terms = {row.term for row in candidates if row.evidence >= _MIN_EVIDENCE}
    vocabulary = sorted(predictive_terms.union(labeling_functions.vocabulary))
    return ToxicityModel(
        vocabulary,
        *_fit_classifier(sample, vocabulary),
        labeling_functions,
        label_model,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] for each full text, and `predicted` (1 if `score` >= 0.5).

    Null and empty texts score the same as texts with no known terms. Duplicate rows get identical
    results.
    """
    vocabulary = pa.array(model.vocabulary, pa.string())

    def score_batch(texts: pa.StringArray) -> np.ndarray:
        rows, columns, values, _ = compute_term_frequencies(texts, vocabulary)
        margins = (
            np.bincount(rows, values * model.weights[columns], len(texts))
            + model.intercept
        )
        return np.exp(-np.logaddexp(0, -margins))

    return with_outputs(
        documents,
        make_batch_udf(documents.sparkSession, score_batch, "double")(
            _to_valid_utf8(text_col)
        ),
        lambda score: {"score": score, "predicted": (score >= 0.5).cast("int")},
    )


def _to_valid_utf8(text_col: str) -> Column:
    return make_valid_utf8(text_or_empty(text_col))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Average targets per distinct text, so duplicates do not make their words look predictive."""
    return texts.groupBy("text").agg(avg("target").alias("target"))


def _with_manual_labels(
    texts: DataFrame, labels: DataFrame | None, id_col: str, max_labels: int
) -> DataFrame:
    """Add the manual label as `target`, which is null for most texts."""
    if labels is None:
        return texts.withColumn("target", lit(None).cast("double"))
    valid_labels = labels.select(
        col(id_col).alias("id"), col("toxic").cast("double")
    ).dropna()
    valid_labels = valid_labels.groupBy("id").agg(avg("toxic").alias("target"))
    sampled_labels = valid_labels.where(
        uniform_hash("id") * valid_labels.count() < max_labels
    )
    capped_labels = stage_and_release_shuffles(
        sampled_labels.orderBy(uniform_hash("id"), "id").limit(max_labels)
    )
    return texts.join(broadcast(capped_labels), "id", "left")


def _with_learned_lexicons(
    labeling_functions: LabelingFunctions, labeled_texts: DataFrame, max_terms: int
) -> LabelingFunctions:
    """Learn lexicons from manual labels, adding each term to the strictest one it qualifies for."""
    base_rate = labeled_texts.agg(avg("target")).first()[0]
    if base_rate in (None, 0, 1):
        return labeling_functions
    learned_lexicons = {name: [] for name in _LEARNED_LEXICONS}
    for row in select_predictive_terms(
        _deduplicate_texts(labeled_texts), base_rate, max_terms
    ):
        for name, (min_evidence, min_precision) in _LEARNED_LEXICONS.items():
            if row.evidence >= min_evidence and row.precision >= min_precision:
                learned_lexicons[name].append(row.term)
                break
    return LabelingFunctions(
        {**learned_lexicons, **labeling_functions.lexicons}, labeling_functions.patterns
    )


def _fit_label_model(
    votes: DataFrame, labeling_functions: LabelingFunctions
) -> tuple[LabelModel, int]:
    """Fit the label model on vote pattern counts and return it with the document count."""
    pattern_counts = (
        votes.groupBy("ballot", "target").count().orderBy("ballot", "target")
    )
    pattern_counts = pattern_counts.limit(_MAX_VOTE_PATTERNS + 1).toArrow()
    if len(pattern_counts) > _MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the votes form over {_MAX_VOTE_PATTERNS} patterns; use fewer voters"
        )
    vote_masks, targets, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    return fit_label_model(labeling_functions.unpack(vote_masks), counts, targets), int(
        counts.sum()
    )


def _fit_classifier(
    sample: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels, using class probabilities as sample weights."""
    vocabulary = pa.array(terms, pa.string())
    n_samples = sample.count()
    if n_samples == 0 or not terms:
        return np.zeros(len(terms)), -np.inf
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, values, _ = compute_term_frequencies(
                batch["text"], vocabulary
            )
            counts = np.bincount(rows, minlength=len(batch))
            fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(vocabulary)),
                "indices": to_list_array(pa.array(columns), counts),
                "values": to_list_array(pa.array(values), counts),
            }
            features = pa.record_batch(fields).to_struct_array().cast(vector_type)
            yield pa.record_batch({"features": features, "target": batch["target"]})

    schema = StructType().add("features", VectorUDT()).add("target", "double")
    label_weights = array(F.sum(1 - col("target")), F.sum("target"))
    examples = (
        sample.mapInArrow(vectorize, schema)
        .groupBy("features")
        .agg(label_weights.alias("shares"))
    )
    examples = stage_and_release_shuffles(
        examples.select("features", posexplode("shares").alias("label", "weight"))
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PENALTY / n_samples,
        standardization=False,
        maxIter=_MOST_PASSES,
    )
    model = estimator.fit(
        examples.coalesce(sample.sparkSession.sparkContext.defaultParallelism)
    )
    return model.coefficients.toArray(), model.intercept
