"""Embed text and normalize the embeddings to unit vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    nullif,
    size,
    sqrt,
    transform,
    when,
)

from topictide.encoders import Encoder
from topictide.functions.scalars import evaluate_once
from topictide.functions.text import truncate_text
from topictide.functions.vectors import squared_norm
from topictide.kernels.arrow import to_lists
from topictide.operators.messages import decode_messages
from topictide.operators.validity import OK, is_ok

# Maximum length of the text passed to an encoder, in code points.
ENCODER_INPUT_LENGTH = 500


def embed_text(
    documents: DataFrame,
    encoder: Encoder,
    size_limit: int | None = ENCODER_INPUT_LENGTH,
) -> DataFrame:
    """Add an `embedding` of the first `size_limit` code points of `text`, or null for null text.

    The `text` column is not truncated. Duplicate texts within an Arrow batch are encoded once.
    """

    @arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        dict_array = texts.dictionary_encode()
        distinct = dict_array.dictionary.to_pylist()
        matrix = np.asarray(encoder(distinct) if distinct else [], np.float32)
        return to_lists(matrix.reshape(len(distinct), encoder.dimension)).take(
            dict_array.indices
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate inference in every filter
    # on its result.
    embed_udf = embed.asNondeterministic()
    return documents.withColumn(
        "embedding", embed_udf(truncate_text(col("text"), size_limit))
    )


def normalize_embeddings(documents: DataFrame, dimension: int) -> DataFrame:
    """Add `status` and, for valid embeddings, the `norm` and unit `vector` as doubles.

    The status is `missing`, `wrong_size`, `not_finite`, `zero` or `ok`.
    """
    embedding = col("embedding")
    norm = col("norm")
    status = (
        when(embedding.isNull(), "missing")
        .when(size(embedding) != dimension, "wrong_size")
        .when(norm == 0, "zero")
        .when(norm < math.inf, OK)
        .otherwise("not_finite")
    )
    unit_vector = transform(embedding, lambda value: value / norm)
    return (
        documents.withColumn("norm", evaluate_once(sqrt(squared_norm(embedding))))
        .withColumn("status", status)
        .withColumn("vector", when(is_ok(), unit_vector))
        .withColumn("norm", when(is_ok(), norm))
    )


def vectorize_texts(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Add a unit `vector` for each `text`, and a `status` giving the reason if it is null."""
    embedded = embed_text(documents, encoder)
    return normalize_embeddings(embedded, encoder.dimension).drop("embedding", "norm")


def vectorize_messages(messages: DataFrame, encoder: Encoder) -> DataFrame:
    """Decode, embed and normalize messages. `status` reports the first validation failure."""
    decoded = decode_messages(messages).withColumn("_fault", nullif("status", lit(OK)))
    vectors = vectorize_texts(decoded, encoder)
    return vectors.withColumn("status", coalesce("_fault", "status")).drop("_fault")
