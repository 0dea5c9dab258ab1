"""Render the corpus-wide consumer's feed as human-readable text without reclustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    format_string,
    struct,
    to_json,
    when,
)

from topictide.operators.ordered import number_rows
from topictide.session import HIGH_COMPRESSION_CODEC, stage
from topictide.sources.commits import commit_version

_ANNOUNCEMENT_KEYS = ["step", "cluster_id"]
# Each task writes a range of members across this many steps, so duplicate texts are adjacent in the
# shuffle and compress well. The tradeoff is one output file per step per task.
_STEPS_PER_TASK = 32


def announce_updates(
    feed: DataFrame, target: str, texts: DataFrame | None = None
) -> DataFrame:
    """Write the feed to a new version of `target` as text files partitioned by step.

    Each announcement has a heading followed by one line per member in arrival order, with the
    member's uuid and text encoded as JSON. Read a step's files in filename order.

    Args:
        feed: One row per announced member. Must include `text` unless `texts` is provided.
        target: Root directory of the versioned output.
        texts: Lookup table of `uuid` and `text` for each `last_seq` in the feed. If provided,
            members are numbered before these columns are joined, which uses far less disk.

    Returns:
        The feed with each member's `text` and `place`, its 1-based position in the announcement.
    """
    if texts is None:
        members = number_rows(feed, _ANNOUNCEMENT_KEYS, ["first_seq", "uuid"], "place")
    else:
        numbered = number_rows(
            feed.drop("uuid"), _ANNOUNCEMENT_KEYS, ["first_seq"], "place"
        )
        # A sort-merge join keeps duplicate texts adjacent, so they compress to about one copy.
        members = numbered.join(texts.hint("merge"), "last_seq").drop("last_seq")
    members = stage(members, codec=HIGH_COMPRESSION_CODEC)
    step_bucket = floor(col("step") / _STEPS_PER_TASK)
    partitioned = members.repartitionByRange(step_bucket, "cluster_id", "first_seq")
    entry = format_string("  %d. %s", "place", to_json(struct("uuid", "text")))
    line = concat_ws("\n", when(col("place") == 1, col("heading")), entry)
    lines = partitioned.sortWithinPartitions(*_ANNOUNCEMENT_KEYS, "place").select(
        "step", line.alias("line")
    )
    commit_version(feed.sparkSession, target, lines.write.partitionBy("step").text)
    return members
