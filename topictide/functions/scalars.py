"""Column expressions for IDs, dates, sort keys, rounding and headings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    concat,
    date_from_unix_date,
    explode_outer,
    floor,
    md5,
    regexp_replace,
    struct,
    to_json,
    unix_seconds,
    when,
)

REPORTED_DECIMALS = 6

# Heading prefixes for update records, padded to the same width.
NEW_HEADING = "New cluster: "
UPDATE_HEADING = "Update:      "

_SECONDS_PER_DAY = 24 * 60 * 60


def hashed_id(*parts: Column) -> Column:
    """Hash `parts` into a deterministic, UUID-formatted ID that is stable across retries."""
    fields = [part.alias(str(position)) for position, part in enumerate(parts)]
    digest = md5(to_json(struct(*fields)))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def utc_day_number(timestamp: Column) -> Column:
    """Return whole UTC days since the Unix epoch, regardless of the session time zone."""
    return floor(unix_seconds(timestamp) / _SECONDS_PER_DAY)


def day_number_to_date(day_number: Column) -> Column:
    """Convert an epoch day from `utc_day_number` to a date."""
    return date_from_unix_date(day_number.cast("int"))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return day_number_to_date(utc_day_number(timestamp))


def descending_sort_key(number: Column) -> Column:
    """Reverse an integer's sort order using bitwise NOT, which unlike negation cannot overflow."""
    return bitwise_not(number)


def evaluate_once(value: Column) -> Column:
    """Prevent the optimizer from inlining an expression into downstream filters and lambdas.

    The result is a single-row generator, so it must be selected as a top-level column rather than
    nested in another expression.
    """
    return explode_outer(array(value))


def round_for_report(value: Column) -> Column:
    """Round a metric to the precision used in reports."""
    return F.round(value, REPORTED_DECIMALS)


def update_heading(cluster_id: Column, update_count: Column) -> Column:
    """Build a heading that marks a cluster as new on first emission and as updated afterwards."""
    return concat(
        when(update_count > 1, UPDATE_HEADING).otherwise(NEW_HEADING), cluster_id
    )
