"""Term counting and supervised feature selection for words and stems."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, try_divide, zeroifnull

from topictide.llm.letters import LetterNormalizer
from topictide.llm.shuffles import freeing_shuffles
from topictide.llm.tasks import use_small_batches

# A stem is a word prefix followed by a hyphen. It matches every word with that prefix.
_STEM_LENGTHS = (4, 5, 6, 7)
_SHORT_TEXT_LENGTH = 1_000
# Minimum sum of targets over the texts containing a term, so that one text cannot get it selected.
_MIN_SUPPORT = 1.5


class TermCounts(NamedTuple):
    """Sparse document-term matrix: text `rows[i]` has `counts[i]` of `vocabulary[columns[i]]`."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    vocabulary: pa.StringArray


def count_terms(
    texts: pa.StringArray, vocabulary: pa.StringArray | None = None
) -> TermCounts:
    """Count `vocabulary` terms in each full text. The vocabulary defaults to all observed terms."""
    normalized = pa.array(map(LetterNormalizer().text, texts.to_pylist()), pa.string())
    tokenized = pc.ascii_split_whitespace(normalized)
    words = tokenized.flatten().dictionary_encode()
    stems = [
        pc.utf8_slice_codeunits(words.dictionary, 0, size) for size in _STEM_LENGTHS
    ]
    forms = [
        words.dictionary,
        *(pc.binary_join_element_wise(stem, "-", "") for stem in stems),
    ]
    lengths = pc.utf8_length(words.dictionary).to_numpy()
    long_enough = np.concatenate([lengths >= size for size in (1, *_STEM_LENGTHS)])
    terms = pc.if_else(long_enough, pa.concat_arrays(forms), None)
    if vocabulary is None:
        vocabulary = terms.drop_null().unique()

    term_ids = (
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().reshape(len(forms), -1)
    )
    in_vocabulary = (term_ids >= 0).any(axis=0)[words.indices]
    columns = term_ids[:, words.indices.to_numpy()[in_vocabulary]]
    packed_indices = (
        tokenized.value_parent_indices().to_numpy()[in_vocabulary] << 32
    ) + columns
    packed_indices, counts = np.unique(packed_indices[columns >= 0], return_counts=True)
    return TermCounts(*np.divmod(packed_indices, 1 << 32), counts, vocabulary)


def compute_term_frequencies(
    texts: pa.StringArray, vocabulary: pa.StringArray | None = None
) -> TermCounts:
    """Return `count_terms` normalized by text length, to downweight incidental words."""
    term_counts = count_terms(texts, vocabulary)
    length_norms = np.sqrt(1 + pc.utf8_length(texts).to_numpy() / _SHORT_TEXT_LENGTH)
    return term_counts._replace(
        counts=term_counts.counts / length_norms[term_counts.rows]
    )


def select_predictive_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[Row]:
    """Select the terms that best predict a high target in `examples` (text, target in [0, 1]).

    Each row has the term's `precision` (the mean target of the texts containing it) and `evidence`
    (the log-likelihood ratio against `base_rate`, which must be between 0 and 1). Texts are
    weighted by term frequency, since long texts contain nearly every term at least once.
    """
    use_small_batches(examples.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, weights, vocabulary = compute_term_frequencies(batch["text"])
            weights = _quantize(weights)
            targets = _quantize(batch["target"].to_numpy())[rows]
            addends = {"n": weights, "sum": weights * targets, "support": targets}
            sums = {
                name: np.bincount(columns, values).astype(float)
                for name, values in addends.items()
            }
            yield pa.record_batch({"term": vocabulary, **sums})

    def relative_entropy(observed: Column, expected: float) -> Column:
        return zeroifnull(observed * log(observed / expected))

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "term string, n double, sum double, support double"
    )
    precision = try_divide(F.sum("sum"), F.sum("n"))
    kl_divergence = relative_entropy(precision, base_rate) + relative_entropy(
        1 - precision, 1 - base_rate
    )
    evidence = F.round(F.sum("n") * kl_divergence, 6)
    has_min_support = (F.sum("support") >= _MIN_SUPPORT).alias("supported")
    term_stats = partial_sums.groupBy("term").agg(
        precision.alias("precision"), evidence.alias("evidence"), has_min_support
    )
    predictive_terms = term_stats.filter(
        col("supported") & (col("precision") > (1 + base_rate) / 2)
    )
    with freeing_shuffles(examples.sparkSession):
        return (
            predictive_terms.orderBy(desc("evidence"), "term")
            .limit(max_terms)
            .collect()
        )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 1/64, so sums are exact in any order and compress well in a shuffle."""
    return np.round(values * 64) / 64
