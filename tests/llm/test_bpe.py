"""Test BPE encoding and decoding against the tokenizers library."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    documents,
    random_text,
    table,
)
from topictide.llm import bpe

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's 2024: we'll SEE…  ΟΔΟΣ İstanbul é ́x",
    "no break\u0085next\x1cunit line\x00nul 😀 中文",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w> x</w>",
    "ab" * 20_000,
    random_text(1, 30_000),
]
TEXT_FRAGMENTS = [*"aaab  \n'sSΣ!.-=0é́ ", "<|endoftext|>", "</w>", "the", "ing"]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def coders(request):
    spec_json = bpe.read_tokenizer(tokenizer_path(request.param))
    return bpe.Encoder(spec_json), bpe.Decoder(spec_json), Tokenizer.from_str(spec_json)


@settings(max_examples=300, deadline=None)
@given(
    text=st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
)
def test_encode_and_decode_match_reference_tokenizer(coders, text):
    encoder, decoder, reference = coders
    ids = encoder.encode(pa.array([text]))
    expected = reference.encode(text, add_special_tokens=False).ids
    assert ids.to_pylist() == [expected]
    assert decoder.decode(ids) == [
        reference.decode(expected, skip_special_tokens=False)
    ]


def test_repeated_symbols_merge_left_to_right_with_small_cache(coders, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED", 8)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 5000)
    encoder, _, reference = coders
    texts = [symbol * length for symbol in "a!.-=o" for length in range(70)]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    for _ in range(2):
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_texts_and_duplicate_rows(spark):
    reference = Tokenizer.from_file(tokenizer_path(bpe.DEFAULT_TOKENIZER))
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, ids, len(ids), reference.decode(ids, skip_special_tokens=False))
        )
    assert_rows_equal(
        bpe.decode(bpe.encode(documents(spark, rows))).drop("text"), expected
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, enumerate(EDGE_CASE_TEXTS)), path), path
    )
    assert_rows_equal(
        decoded_df.select("decoded"), [(text or "",) for text in EDGE_CASE_TEXTS]
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(None,), ([],), ([320, None, -1, 10**6],)]
    tokens_df = table(spark, rows, token_ids=pa.list_(pa.int32()))
    assert_rows_equal(
        bpe.decode(tokens_df).select("decoded"), [("",), ("",), ("a</w>",)]
    )


def test_empty_table_and_extra_columns(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).count() == 0
    assert_preserves_other_columns(
        documents(spark, [(1, "a b")]), bpe.encode, "n_tokens"
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(bpe.read_tokenizer())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.read_tokenizer(str(tmp_path / "random.json"))
