"""Tests for substring deduplication against a brute-force count of all word windows."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    documents,
    random_text,
    words,
)
from topictide.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages


def brute_force_substring_dedup(rows, window):
    tokenized_docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ngrams_by_doc = [
        list(zip(*(tokens[offset:] for offset in range(window))))
        for tokens in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), tokens, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        expected.append(
            (doc_id, len(tokens), len(removed_positions), deduplicated_text)
        )
    return expected


def assert_matches_brute_force(spark, rows, window):
    result_df = remove_repeated_passages(documents(spark, rows), window)
    assert_rows_equal(
        result_df.drop("text", "removed_spans"),
        brute_force_substring_dedup(rows, window),
    )


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_window_length_repeats_at_all_offsets_and_keeps_shorter_repeats(spark):
    texts = []
    for case in range(21 * 21 + 40):
        passage = words(case, 35 if case < 21 * 21 else 34)
        for side, offset in enumerate(divmod(case, 21)):
            padding = [f"p{case}.{side}.{i}" for i in range(offset)]
            texts.append(" ".join(padding + passage + padding[: case % 3]))
    assert_matches_brute_force(spark, list(enumerate(texts)), 35)


@pytest.mark.parametrize("window", [1, 12])
def test_removes_random_repeats_with_broadcast_disabled(spark, limits, window):
    limits(broadcastBytes=0)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=size) + [f"end{size}"]) for size in range(70)]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_handles_nulls_duplicates_and_long_texts(spark):
    passage = random_text(1, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        *[(4, random_text(2, 35))] * 2,
        *[(5, random_text(3, 34))] * 2,
        (5, "la " * 36),
        (6, "lo " * 35),
        (None, f"{random_text(4, 60_000)} {passage}"),
        (7, "start\n" + passage.replace(" ", " \r\n") + " no break"),
        (8, passage.upper()),
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_empty_input_extra_columns_and_removed_spans(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    input_df = documents(spark, [(1, "x a b y a b")])
    assert_preserves_other_columns(input_df, remove_repeated_passages, "n_words")
    expected_spans = [{"start": 1, "end": 3}, {"start": 4, "end": 6}]
    assert_rows_equal(
        remove_repeated_passages(input_df, 2).select("removed_spans"),
        [(expected_spans,)],
    )
