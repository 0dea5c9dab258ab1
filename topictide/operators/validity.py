"""Invalid input handling. Operators that may receive invalid rows add a `status` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, format_string

OK = "ok"


def is_ok() -> Column:
    """Return a predicate that is true for valid rows."""
    return col("status") == OK


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the valid rows without the `status` column."""
    return df.filter(is_ok()).drop("status")


def filter_invalid(df: DataFrame) -> DataFrame:
    """Return the invalid rows to quarantine, with `status` as the rejection reason."""
    return df.filter(~is_ok()).drop("norm", "vector")


def require_valid(df: DataFrame) -> DataFrame:
    """Pass rows through, but fail the job on an invalid row, reporting its `seq` and `status`."""
    error_message = format_string("invalid input at seq %s: %s", "seq", "status")
    return df.filter(assert_true(is_ok(), error_message).isNull())
