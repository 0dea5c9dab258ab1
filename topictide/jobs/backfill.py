"""Backfill daily cluster updates from stored arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topictide.functions.scalars import day_number_to_date, utc_day_number
from topictide.operators.replay import replay_updates
from topictide.settings import DEFAULT_RULE, FitRule
from topictide.sources.commits import write_version


def backfill_daily_updates(
    arrivals: DataFrame, target: str, keys: Sequence[str], rule: FitRule = DEFAULT_RULE
) -> DataFrame:
    """Replay (keys, seq, received_at, uuid, vector) rows with one step per UTC day.

    Writes the updates as a new version of the `target` table, partitioned by `day`, and returns
    the written rows.
    """
    daily_arrivals = arrivals.withColumn("step", utc_day_number(col("received_at")))
    updates = replay_updates(daily_arrivals, keys, rule).select(
        *keys,
        day_number_to_date(col("step")).alias("day"),
        "first_uuid",
        "cluster_id",
        day_number_to_date(col("born_step")).alias("born_on"),
        "updates",
        "n_documents",
    )
    return write_version(updates.hint("rebalance", "day"), target, ["day"])
