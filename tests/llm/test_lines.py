"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    documents,
    edited,
    brute_force_components,
    random_text,
)
from topictide.llm.lines import MinHash, dedup_lines


def jaccard_similarity(*lines):
    left, right = (
        {line[i : i + 5] for i in range(max(len(line) - 4, 1))} for line in lines
    )
    return len(left & right) / len(left | right)


def test_lsh_banding_has_high_recall_at_threshold_and_skips_unrelated_pairs():
    pairs = [
        (random_text(seed, 40), edited(random_text(seed, 40), seed, 3))
        for seed in range(600)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard_similarity(*pair) < 0.83]

    def is_candidate_pair(left, right):
        signatures, line_indices = MinHash().signatures([left.encode(), right.encode()])
        return (signatures[line_indices == 0] == signatures[line_indices == 1]).any()

    assert len(pairs) > 100
    assert sum(is_candidate_pair(*pair) for pair in pairs) >= 0.98 * len(pairs)
    assert not any(
        is_candidate_pair(left[0], right[0]) for left, right in zip(pairs, pairs[1:])
    )


def test_keeps_first_line_of_each_duplicate_group(spark):
    lines = [edited(random_text(seed % 4, 50), seed, seed % 5) for seed in range(120)]
    lines += [random_text(seed, 1 + seed % 9) for seed in range(30)]
    rows = [(doc_id, "\n".join(lines[doc_id::30])) for doc_id in range(30)]
    ordered = [line for _, text in rows for line in text.split("\n")]
    components = brute_force_components(
        len(ordered), lambda a, b: jaccard_similarity(ordered[a], ordered[b]) >= 0.8
    )
    expected_lines = [
        [ordered[i] for i in sorted(set(components)) if i // 5 == doc_id]
        for doc_id, _ in rows
    ]
    expected = enumerate(map("\n".join, expected_lines))
    result_df = dedup_lines(documents(spark, rows), tile_bytes=10_000)
    assert_rows_equal(result_df.select("doc_id", "kept_text"), expected)


def test_nulls_ties_duplicates_and_long_texts(spark):
    long_line = " ".join(f"w{i * 7919}" for i in range(30_000))
    rows = [
        (1, None, [], 0, None),
        (2, "", [], 0, ""),
        (None, "hi\nlast", [0], 2, "last"),
        *[(3, "hi\n\n \nhi\n\nho\n", [3], 7, "hi\n\n \n\nho\n")] * 2,
        (3, "😀é", [], 1, "😀é"),
        (4, long_line, [], 1, long_line),
        (5, "ho\n" + edited(long_line, 1, 200), [0, 1], 2, ""),
        (6, "again\n" * 20_000, list(range(1, 20_000)), 20_001, "again\n"),
    ]
    assert_rows_equal(dedup_lines(documents(spark, [row[:2] for row in rows])), rows)


def test_empty_table_and_extra_columns(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
    assert_preserves_other_columns(
        documents(spark, [(1, "a\na")]), dedup_lines, "n_lines"
    )
