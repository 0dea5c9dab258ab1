"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    documents,
    random_text,
    table,
    words,
)
from topictide.llm.decontamination import ItemIndex, find_contamination

LONG_ITEM = words(1, 40)
ITEMS = [
    (10, " ".join(LONG_ITEM)),
    (9, " ".join(LONG_ITEM[5:25])),
    (9, "Émile, Zola!"),
    (2, "solo"),
    (2, "solo"),
    (None, "nameless item here"),
    (5, None),
    (6, " ?! "),
]
DOCUMENTS = [
    (1, random_text(2, 30) + " " + "-".join(LONG_ITEM[3:22]).replace("ka", "KA")),
    (2, " ".join(LONG_ITEM[:12])),
    (3, random_text(3, 19) + " solo"),
    (4, random_text(3, 20) + " solo"),
    (4, random_text(3, 20) + " solo"),
    (5, "émile zola, Émile ZOLA; nameless item_here"),
    (6, None),
    (7, ""),
    (None, random_text(4, 50_000) + " " + " ".join(LONG_ITEM[-13:])),
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items, window):
    doc_words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(doc_words) if item_words else 0):
            if tuple(doc_words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


small_alphabet_texts = st.lists(st.sampled_from("abc"), max_size=25).map(" ".join)


@given(
    text=small_alphabet_texts,
    items=st.lists(small_alphabet_texts, max_size=5),
    window=st.integers(1, 9),
)
def test_index_search_matches_brute_force(text, items, window):
    items = [(str(i), item) for i, item in enumerate(items)]
    n_words, spans, matched_ids = ItemIndex(items, window).search(text.encode())
    hit_positions = [position for span in spans for position in range(*span)]
    assert (n_words, hit_positions, sorted(matched_ids)) == brute_force_contamination(
        text, items, window
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 200])
def test_edge_cases_with_single_and_multiple_shards(spark, shard_bytes):
    expected = []
    for doc_id, text in DOCUMENTS:
        n_words, hit_positions, matched_ids = brute_force_contamination(text, ITEMS, 13)
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                doc_id,
                n_words,
                hit_positions,
                len(hit_positions),
                matched_ids,
                contaminated,
            )
        )
    assert [row[0] for row in expected if row[-1]] == [1, 3, 5]
    result_df = find_contamination(
        documents(spark, DOCUMENTS), benchmark(spark, ITEMS), shard_bytes=shard_bytes
    )
    assert_rows_equal(result_df.drop("text"), expected)


def test_empty_tables_and_extra_columns(spark):
    docs = documents(spark, [(1, "solo act")])
    benchmark_df = benchmark(spark, ITEMS)
    assert find_contamination(documents(spark, []), benchmark_df).count() == 0
    result_df = find_contamination(docs, benchmark(spark, []))
    assert_rows_equal(result_df, [(1, "solo act", 2, [], 0, [], False)])
    assert_preserves_other_columns(
        docs, lambda df: find_contamination(df, benchmark_df), "n_hit"
    )
