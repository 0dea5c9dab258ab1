"""Test the PartEnum similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    documents,
    edited,
    brute_force_components,
    random_text,
)
from topictide.llm.ngram_join import PartEnum, drop_near_duplicates, jaccard_components


def shingles(text, size):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def brute_force_duplicate_groups(rows, scheme):
    shingle_sets = [shingles(text, scheme.size) for _, text in rows]

    def is_similar(i, j):
        left, right = shingle_sets[i], shingle_sets[j]
        return bool(left) and 100 * len(left & right) >= scheme.percent * len(
            left | right
        )

    groups = brute_force_components(len(rows), is_similar)
    sizes = Counter(groups)
    return [
        (
            doc_id,
            len(shingle_set),
            min(row[0] for row, g in zip(rows, groups) if g == group),
            sizes[group],
        )
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    ]


def generate_near_duplicate_corpus():
    """Generate near-duplicates of varying similarity, a revision chain and shared-prefix texts."""
    base = random_text(1, 120)
    passage = random_text(2, 60)
    texts = [base] * 5 + [edited(base, seed, 1 + seed % 5) for seed in range(60)]
    revision = random_text(3, 100)
    for seed in range(40):
        revision = edited(revision, seed, 1)
        texts.append(revision)
    texts += [f"{passage} {random_text(100 + seed, 2 + seed)}" for seed in range(40)]
    texts += [random_text(200 + seed, seed) for seed in range(1, 30)]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=400, deadline=None)
@given(
    union=st.integers(1, 400),
    percent=st.sampled_from([50, 80, 90, 97, 100]),
    split=st.floats(0, 1),
    seed=st.integers(0, 2**32),
)
def test_sets_at_the_threshold_always_share_a_signature(union, percent, split, seed):
    features = np.random.default_rng(seed).integers(0, 2**64, union, np.uint64)
    n_differences = union * (100 - percent) // 100
    n_left_only = round(n_differences * split)
    left = features[: union - n_differences + n_left_only]
    right = features[n_left_only:]
    signatures, set_indices = PartEnum(percent=percent).sign([left, right])
    assert set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])


def test_unrelated_texts_share_no_signature():
    signatures, _ = PartEnum().signatures(
        [random_text(seed, 300).encode() for seed in range(50)]
    )
    assert len(set(signatures)) == len(signatures)


@pytest.mark.parametrize(
    ("scheme", "tile_bytes"), [(PartEnum(3, 90), 12_000), (PartEnum(), 2**20)]
)
def test_components_match_brute_force(spark, scheme, tile_bytes):
    rows = generate_near_duplicate_corpus()
    result_df = jaccard_components(
        documents(spark, rows), scheme, tile_bytes=tile_bytes
    )
    assert_rows_equal(
        result_df.drop("text"), brute_force_duplicate_groups(rows, scheme)
    )


def test_nulls_ties_duplicates_and_long_texts(spark):
    long_text = random_text(1, 40_000)
    twelve_words = "a b c d e f g h i j k l"
    rows = [
        (1, None, 0, 1, 1),
        (2, " \n", 0, 2, 1),
        (3, " \n", 0, 3, 1),
        (5, "Two\tWORDS", 1, 4, 4),
        *[(4, "two words", 1, 4, 4)] * 2,
        (None, "two words", 1, 4, 4),
        (4, "École", 1, 4, 1),
        (None, "école", 1, None, 1),
        (6, twelve_words, 10, 6, 2),
        (7, twelve_words[:-2], 9, 6, 2),
        (8, twelve_words[4:], 8, 8, 1),
    ]
    for doc_id, text in ((9, long_text), (10, edited(long_text, 1, 500))):
        rows.append((doc_id, text, len(shingles(text, 3)), 9, 2))
    docs = documents(spark, [row[:2] for row in rows])
    assert_rows_equal(jaccard_components(docs, PartEnum(3, 90)), rows)
    expected_deduped = {row[:2] for row in rows if row[0] == row[3]}
    assert_rows_equal(drop_near_duplicates(docs, PartEnum(3, 90)), expected_deduped)


def test_empty_table_and_extra_columns(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
    docs = documents(spark, [(1, "a b"), (2, "A B")])
    assert_preserves_other_columns(docs, jaccard_components, "component_id")
