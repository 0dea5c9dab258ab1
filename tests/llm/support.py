"""Test data builders and assertions for the corpus operators. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vo",
    "ne",
    "dri",
    "pa",
    "zu",
    "bel",
    "gön",
    "é",
]
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "Key_",
    "found",
    "value",
    "_value",
    "handle",
    "digest",
    "count",
    "a.b",
    "x y",
]


def words(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed, count, syllables=SYLLABLES):
    return " ".join(words(seed, count, syllables))


def edited(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def table(spark, rows, **types):
    """Create a three-partition DataFrame from tuples, using the given Arrow column types."""
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types))
    ).repartition(3)


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def collect_records(rows):
    return rows.toArrow().to_pylist()


def collect_by_id(rows, id_col="doc_id"):
    return {row[id_col]: row for row in collect_records(rows)}


def assert_rows_equal(rows, expected):
    """Assert that the DataFrame contains exactly the expected tuples, ignoring row order."""
    actual = [tuple(row.values()) for row in collect_records(rows)]
    actual = Counter(map(repr, actual))
    expected = Counter(map(repr, expected))
    assert (
        actual == expected
    ), f"got {actual - expected!s:.999}\nnot {expected - actual!s:.999}"


def assert_preserves_other_columns(rows, operator, output_col):
    """Assert that extra columns are preserved and `output_col` is replaced case-insensitively."""
    extra_exprs = [
        f"'kept' AS `{name}`" for name in [*CONFLICTING_COLUMNS, output_col.upper()]
    ]
    result_df = operator(rows.selectExpr("*", *extra_exprs))
    assert [name.lower() for name in result_df.columns].count(output_col) == 1
    records = collect_records(result_df)
    assert len(records) == rows.count()
    assert all(row[name] == "kept" for row in records for name in CONFLICTING_COLUMNS)
    assert all(row[output_col] != "kept" for row in records)


def brute_force_components(n_nodes, has_edge):
    """Label each node with the lowest index in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for right in range(n_nodes):
        for left in range(right):
            if labels[left] != labels[right] and has_edge(left, right):
                low, high = sorted((labels[left], labels[right]))
                labels = [low if label == high else label for label in labels]
    return labels
