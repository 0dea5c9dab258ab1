"""Test the corpus queries against reference SQL, the tokenizers library and held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import assert_rows_equal, collect_by_id
from tests.support.folders import get_test_data_path
from topictide.llm import bpe, queries, queries_sql

REFERENCE_SQL = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.maximal_chats: queries_sql.MAXIMAL_CHATS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.fixture
def folder():
    return get_test_data_path("sf0.01")


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_SQL[query])
        actual = query(spark, folder)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def test_bpe_round_trip(spark, folder):
    reference = Tokenizer.from_str(bpe.read_tokenizer())
    expected = []
    for row in read_rows(folder, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, folder), expected)


def held_out(rows, predictions, fold, n_folds):
    for doc_id, prediction in predictions.items():
        assert prediction["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % n_folds == fold
        )
        assert 0 <= prediction["score"] <= 1
    return [
        row | predictions[row["doc_id"]]
        for row in rows
        if predictions[row["doc_id"]]["held_out"]
    ]


def test_language_accuracy_on_held_out_documents(spark, folder):
    predictions = collect_by_id(queries.document_languages(spark, folder))
    rows = held_out(read_rows(folder, "documents"), predictions, 2, 4)
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) >= 0.98


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    folder = get_test_data_path("sf0.1")
    rows = held_out(
        read_rows(folder, "labels"),
        collect_by_id(queries.toxicity_scores(spark, folder)),
        0,
        5,
    )
    assert np.mean([row["predicted"] for row in rows if row["toxic"]]) >= 0.85
    assert np.mean([row["toxic"] for row in rows if row["predicted"]]) >= 0.95
