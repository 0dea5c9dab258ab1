"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that
two texts share, and divides by the geometric mean of their individual counts (Ionescu, Popescu
and Cahill, String Kernels for Native Language Identification, 2016). With the Nyström method each
text is compared with only a few hundred landmark texts, and the similarities are the features of
a one-vs-rest regression per language. Scoring uses only matrix products and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, col, make_valid_utf8

from topictide.kernels.arrow import to_lists, to_matrix
from topictide.llm.columns import text_or_empty, uniform_hash, with_outputs
from topictide.llm.hashing import sorted_distinct
from topictide.llm.letters import SPACE, LetterNormalizer
from topictide.llm.tasks import WorkerSingleton, make_batch_udf
from topictide.session import stage

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# N-grams are hashed to this many bits, which bounds a landmark's size regardless of text length.
_NGRAM_BITS = 18
# The multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PRODUCT_ROWS, _PRODUCT_COLUMNS = 64, 2048


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Attributes:
        languages: The languages the model can predict, in sorted order.
        landmarks: One bitset per n-gram, marking the landmarks that contain it.
        weights: Regression coefficients, indexed [landmark, language].
    """

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame,
    sample_rows: int = 16_384,
    landmarks: int = 256,
    ridge: float = 0.1,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit on up to `sample_rows` distinct full texts, sampled by hash and balanced by language.

    The first `landmarks` sampled texts become the landmarks; allow a few dozen per language. Rows
    with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    spark = documents.sparkSession
    labelled = documents.select(
        col(lang_col).alias("lang"), text_or_empty(text_col).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts = stage(
        labelled.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    )
    num_languages = text_counts.count()
    if num_languages == 0:
        return LanguageModel(
            (), np.zeros((2**_NGRAM_BITS, 0), np.uint8), np.zeros((0, 1))
        )
    if num_languages > landmarks:
        raise ValueError(
            f"{num_languages} languages need more than {landmarks} landmarks"
        )

    # Scale the hash so that `rank < k` selects about k texts from each language.
    ranked = labelled.join(broadcast(text_counts), "lang").select(
        "lang",
        make_valid_utf8("text").alias("text"),
        (uniform_hash("text") * col("texts")).alias("rank"),
    )
    sample = stage(ranked.filter(col("rank") < sample_rows / num_languages).distinct())

    bitsets, num_landmarks = _build_landmark_bitsets(
        sample.orderBy("rank", "lang").limit(landmarks)
    )
    kernel = WorkerSingleton(spark, SpectrumKernel, bitsets, num_landmarks)
    similarity_udf = make_batch_udf(
        spark, lambda texts: to_lists(kernel.get()(texts.to_pylist())), "array<float>"
    )
    examples = sample.select(
        "rank", "lang", similarity_udf(col("text")).alias("features")
    )
    examples = examples.orderBy("rank", "lang").limit(sample_rows).toArrow()

    languages, classes = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    features = to_matrix(examples["features"])
    targets = np.eye(len(languages))[classes]
    normal_matrix = (
        features.T @ features
        + ridge * SpectrumKernel(bitsets, num_landmarks).among_landmarks()
    )
    weights = np.linalg.lstsq(normal_matrix, features.T @ targets, rcond=None)[0]
    return LanguageModel(tuple(languages), bitsets, weights)


def identify_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its `score`, the highest regression output clipped to [0, 1].

    Ties resolve to the first language in sorted order. A text that is null or has no letters is
    `UNDETERMINED` with score 0, as is every text if the model has no languages. Duplicate rows
    get identical results.
    """
    spark = documents.sparkSession
    weights = model.weights
    languages = model.languages or (UNDETERMINED,)
    kernel = WorkerSingleton(spark, SpectrumKernel, model.landmarks, len(weights))

    def predict(batch: pa.StringArray) -> list[tuple[str, float]]:
        texts = batch.to_pylist()
        # Round so that results do not depend on summation order, which varies by batch.
        outputs = (kernel.get()(texts) @ weights).round(9)
        return [
            (
                (languages[lang_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, lang_index, score in zip(
                texts, outputs.argmax(1), outputs.max(1).clip(0, 1)
            )
        ]

    predict_udf = make_batch_udf(spark, predict, "struct<lang:string, score:double>")
    return with_outputs(
        documents,
        predict_udf(make_valid_utf8(text_or_empty(text_col))),
        lambda prediction: {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
        },
    )


def extract_hashed_ngrams(text: str, normalizer: LetterNormalizer) -> np.ndarray:
    """Return a text's distinct character n-gram hashes, with words padded by single spaces."""
    codes = normalizer.points(f" {text} ")
    codes = codes[np.append(True, (codes[1:] != SPACE) | (codes[:-1] != SPACE))]
    hashes = codes * _HASH_MULTIPLIER
    hashes_by_length = [hashes[codes != SPACE]]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
        hashes_by_length.append(hashes)
    return sorted_distinct(np.concatenate(hashes_by_length) >> (32 - _NGRAM_BITS))


def _ngram_presence_mask(ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a boolean mask of the n-grams that occur in any of `ngram_sets`."""
    mask = np.zeros(2**_NGRAM_BITS, bool)
    mask[np.concatenate(ngram_sets)] = True
    return mask


def _build_landmark_bitsets(landmarks_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return a landmark bitset per n-gram and the landmark count, without collecting any text."""

    def build_bitmaps(texts: pa.StringArray) -> list[bytes]:
        normalizer = LetterNormalizer()
        ngram_sets = (
            extract_hashed_ngrams(text, normalizer) for text in texts.to_pylist()
        )
        return [
            np.packbits(_ngram_presence_mask([ngram_set])).tobytes()
            for ngram_set in ngram_sets
        ]

    bitmap_udf = make_batch_udf(landmarks_df.sparkSession, build_bitmaps, "binary")
    bitmaps = sorted(
        bytes(row[0]) for row in landmarks_df.select(bitmap_udf(col("text"))).collect()
    )
    bitsets = np.zeros((math.ceil(len(bitmaps) / 8), 2**_NGRAM_BITS), np.uint8)
    for i, bitmap in enumerate(bitmaps):
        bitsets[i // 8] |= np.unpackbits(np.frombuffer(bitmap, np.uint8)) << (7 - i % 8)
    return np.ascontiguousarray(bitsets.T), len(bitmaps)


class SpectrumKernel:
    """The normalized spectrum kernel between input texts and the landmarks."""

    def __init__(self, landmarks: np.ndarray, count: int) -> None:
        """Initialize from `landmarks`, which holds a packed bitset of `count` bits per n-gram."""
        self._landmarks = landmarks
        self._count = count
        self._letters = LetterNormalizer()
        self._known = landmarks.any(axis=1)
        self._sizes = np.zeros(count)
        for _, block in self._blocks(np.flatnonzero(self._known)):
            self._sizes += block.sum(axis=0)

    def _blocks(self, ngrams: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the landmark presence matrix for `ngrams` in blocks of bounded size."""
        for start in range(0, len(ngrams), _PRODUCT_COLUMNS):
            span = slice(start, start + _PRODUCT_COLUMNS)
            bits = np.unpackbits(
                self._landmarks[ngrams[span]], axis=1, count=self._count
            )
            yield span, bits.astype(np.float32)

    def among_landmarks(self) -> np.ndarray:
        """Return the pairwise kernel (Gram) matrix of the landmarks."""
        overlaps = sum(
            block.T @ block for _, block in self._blocks(np.flatnonzero(self._known))
        )
        return overlaps / np.sqrt(np.outer(self._sizes, self._sizes)).clip(min=1)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return a similarity matrix with one row per text and one column per landmark."""
        similarities = np.zeros((len(texts), self._count))
        ngram_to_column = np.zeros(2**_NGRAM_BITS, np.int32)
        for start in range(0, len(texts), _PRODUCT_ROWS):
            rows = slice(start, start + _PRODUCT_ROWS)
            ngram_sets = [
                extract_hashed_ngrams(text, self._letters) for text in texts[rows]
            ]
            ngrams = np.flatnonzero(_ngram_presence_mask(ngram_sets) & self._known)
            ngram_to_column[ngrams] = np.arange(len(ngrams))
            presence = np.zeros((len(ngram_sets), len(ngrams)), np.float32)
            for row, ngram_set in zip(presence, ngram_sets):
                row[ngram_to_column[ngram_set[self._known[ngram_set]]]] = 1
            overlaps = sum(
                presence[:, span] @ block for span, block in self._blocks(ngrams)
            )
            scale = np.sqrt(
                np.outer([len(ngram_set) for ngram_set in ngram_sets], self._sizes)
            )
            similarities[rows] = overlaps / scale.clip(min=1)
        return similarities
