"""Tests for text encoders and the embedding operators."""

from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.brute_force import bigram_counts
from topictide.encoders import BigramEncoder, SentenceEncoder
from topictide.operators.embedding import embed_text, vectorize_texts


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(max_size=30) | st.text("İΣσa😀 ", max_size=6), min_size=1))
def test_batch_encoding_matches_per_text_bigram_counts(texts):
    assert BigramEncoder()(texts).tolist() == [bigram_counts(text) for text in texts]


def test_never_zero_changes_only_zero_vectors():
    vectors = BigramEncoder(never_zero=True)(["", "x", "word"])
    assert vectors.any(axis=1).all()
    assert vectors[2].tolist() == bigram_counts("word")


def test_size_limit_truncates_encoder_input_and_preserves_text_column(spark):
    texts = ["😀b" * 250 + suffix for suffix in ("one", "two")]
    documents_df = spark.createDataFrame([(text,) for text in texts], "text string")
    limited_rows = embed_text(documents_df, BigramEncoder()).collect()
    assert [row.text for row in limited_rows] == texts
    assert limited_rows[0].embedding == limited_rows[1].embedding
    unlimited_rows = embed_text(
        documents_df, BigramEncoder(), size_limit=None
    ).collect()
    assert unlimited_rows[0].embedding != unlimited_rows[1].embedding


def test_accepts_any_callable_with_dimension_as_encoder(spark):
    def count_letters(texts):
        return np.array([[text.count("a"), text.count("b")] for text in texts])

    count_letters.dimension = 2
    documents_df = spark.createDataFrame([("aaabbbb",), ("c",), (None,)], "text string")
    rows = (
        vectorize_texts(documents_df, count_letters)
        .select("status", "vector")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        ("ok", [0.6, 0.8]),
        ("zero", None),
        ("missing", None),
    ]


def test_sentence_encoder_mean_pools_all_windows_excluding_padding(
    tmp_path, monkeypatch
):
    tokenizers = pytest.importorskip("tokenizers")
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "a": 1, "b": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    # Stub the inference session to return a one-hot vector for each token.
    stub_session = SimpleNamespace(
        get_inputs=lambda: [
            SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")
        ],
        run=lambda _, inputs: [np.eye(3)[inputs["input_ids"]]],
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: stub_session)

    encoder = SentenceEncoder(str(tmp_path), dimension=3, max_tokens=4, batch_size=3)
    vectors = encoder(["a a a b b b", "b", "", "a z"])
    assert vectors.tolist() == [[0, 0.5, 0.5], [0, 0, 1], [0, 0, 0], [0.5, 0.5, 0]]
