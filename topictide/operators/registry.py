"""Registry of stable cluster ids, active or inactive, and their last known member sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from topictide.operators.groups import null_safe_join
from topictide.operators.ordered import number_rows

STORED_TYPE = "struct<step:bigint,first_seq:bigint,label:bigint>"
ENTRY_SCHEMA = f"cluster_id string, size bigint, stored {STORED_TYPE}, updates bigint"
MEMBER_SCHEMA = "cluster_id string, uuid string"


def stored_at(step: Column, first_seq: Column, label: Column) -> Column:
    """Build the `stored` sort key, which orders member sets by step, then by earliest member."""
    return struct(step, first_seq, label).cast(STORED_TYPE)


@dataclass(frozen=True)
class Registry:
    """Cluster membership, normalized into two tables so row size is independent of cluster size.

    Attributes:
        keys: The columns that identify a model; empty for a corpus-wide model.
        entries: (keys, cluster_id, size, stored, updates). `stored` orders a key's entries, and
            `updates` counts the updates emitted for the id.
        members: (keys, cluster_id, uuid).
    """

    keys: Sequence[str]
    entries: DataFrame
    members: DataFrame

    @classmethod
    def empty(
        cls, template_df: DataFrame, keys: Sequence[str], id_type: str = "string"
    ) -> Registry:
        """Create an empty registry with the key columns of `template_df`."""
        empty_df = template_df.limit(0).select(
            *keys,
            lit(None).cast(id_type).alias("cluster_id"),
            lit(None).cast("bigint").alias("stored_order"),
            lit(None).cast("bigint").alias("updates"),
            lit(None).cast("array<string>").alias("members"),
        )
        return cls.from_lists(empty_df, keys)

    @classmethod
    def from_lists(cls, df: DataFrame, keys: Sequence[str]) -> Registry:
        """Build a registry from rows of (keys, cluster_id, stored_order, updates, members)."""
        entries = df.select(
            *keys,
            "cluster_id",
            size("members").cast("bigint").alias("size"),
            stored_at(col("stored_order"), lit(None), lit(None)).alias("stored"),
            "updates",
        )
        members = df.select(*keys, "cluster_id", explode("members").alias("uuid"))
        return cls(keys, entries, members)

    def to_lists(self) -> DataFrame:
        """Export in the `from_lists` format, adding `place`, a 1-based row number within each key.

        Entries loaded from that format keep their `stored_order`. Each member list must fit in a
        single row.
        """
        entry_keys = [*self.keys, "cluster_id"]
        member_lists = self.members.groupBy(*entry_keys).agg(
            sort_array(collect_list("uuid")).alias("members")
        )
        numbered = number_rows(self.entries, self.keys, ["stored"], "place")
        offset = when(col("stored.first_seq").isNull(), 0).otherwise(col("place"))
        return null_safe_join(numbered, member_lists, entry_keys).select(
            *entry_keys,
            (col("stored.step") + offset).alias("stored_order"),
            "updates",
            "members",
            "place",
        )

    def next_step(self) -> int:
        """Return a step number greater than that of every entry."""
        return (self.entries.agg(F.max("stored.step")).first()[0] or 0) + 1
