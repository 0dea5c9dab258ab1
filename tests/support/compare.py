"""Helpers for comparing query results regardless of row order."""

import math
from collections import defaultdict
from operator import itemgetter

# Summation order can change a result by one unit in the last reported decimal place.
TOLERANCE = 1.1e-6


def collect_rows(df):
    return df.toArrow().to_pylist()


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(actual, expected):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}\nbut expected {expected_row}"


def assert_one_to_one(rows, column, *key_columns):
    """Assert a one-to-one mapping between the values of `column` and those of `key_columns`."""
    num_groups = len(group_rows(rows, column, *key_columns))
    assert (
        len(group_rows(rows, column))
        == len(group_rows(rows, *key_columns))
        == num_groups
    )


def _sort_key(value):
    if isinstance(value, dict):
        return str([_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, list):
        return str([_sort_key(item) for item in value])
    if hasattr(value, "timestamp"):
        return str(value.timestamp())
    return "" if isinstance(value, float) else repr(value)


def _is_close(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=TOLERANCE) or repr(got) == repr(wanted)
    return got == wanted
