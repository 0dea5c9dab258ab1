"""Decode messages and split them into document and quarantine tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from topictide.operators.messages import decode_messages
from topictide.operators.validity import filter_valid, filter_invalid, require_valid
from topictide.session import run_concurrently, stage
from topictide.sources.commits import write_version


def decode_to_tables(
    messages: DataFrame, target: str, *, strict: bool = False
) -> DataFrame:
    """Decode messages into new versions of `<target>/documents` and `<target>/quarantine`.

    Invalid messages are quarantined intact, with their `status`. If `strict` is set, an invalid
    message fails the job instead and nothing is committed. Returns all decoded messages.
    """
    decoded = decode_messages(messages)
    decoded = stage(require_valid(decoded) if strict else decoded, ["status"])
    run_concurrently(
        messages.sparkSession,
        partial(
            write_version,
            filter_valid(decoded).drop("data", "attributes"),
            f"{target}/documents",
        ),
        partial(
            write_version,
            filter_invalid(decoded).drop("uuid", "text"),
            f"{target}/quarantine",
        ),
    )
    return decoded
