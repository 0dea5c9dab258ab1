"""Helpers for adding output columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

Outputs = Callable[[Column], Mapping[str, Column]]


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def text_digest(value: Column | str) -> Column:
    """Return the 16-byte MD5 digest used in place of a text in shuffles and joins."""
    return unhex(md5(value))


def uniform_hash(*values: Column | str) -> Column:
    """Hash `values` to a number in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64(*values), 11) / 2.0**53


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it matches no lowercased column name in `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def with_outputs(df: DataFrame, value: Column, build_outputs: Outputs) -> DataFrame:
    """Evaluate `value` once per row and add the columns that `build_outputs` derives from it."""
    temp_col = unused_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(build_outputs(col(temp_col))))
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, build_outputs: Outputs
) -> DataFrame:
    """Join `lookup_df` and add the columns that `build_outputs` derives from each row's match.

    The match is null for unmatched rows. `lookup_df` must be unique on its `key` column. This is a
    plain left join, so adaptive query execution can split partitions skewed by a hot key.
    """
    key_col = unused_column_name(df, "key")
    match_col = unused_column_name(df, "found")
    matches = lookup_df.select(struct("*").alias(match_col))
    joined = df.withColumn(key_col, join_key).join(
        matches, col(key_col) == col(match_col)["key"], "left"
    )
    return joined.withColumns(dict(build_outputs(col(match_col)))).drop(
        key_col, match_col
    )
