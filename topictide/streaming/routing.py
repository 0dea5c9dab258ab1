"""Routing that lets rows with large keys bypass the keyed consumer's stateful task."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topictide.operators.groups import broadcast_if_small, null_safe_join
from topictide.settings import Limits
from topictide.sources.commits import append_batch, commit_table


class LargeKeyRegistry:
    """A lookup table of keys that bypass the state store, used in stream-static joins."""

    def __init__(self, folder: str, keys: Sequence[str], backlog: DataFrame) -> None:
        """Open the registry. A new one is seeded with the keys already large in `backlog`."""
        spark = backlog.sparkSession
        large_keys = (
            backlog.groupBy(*keys)
            .count()
            .filter(col("count") > Limits.of(spark).tile_rows)
        )
        commit_table(large_keys.select(*keys), f"{folder}/backlog")
        reader = spark.read.schema(backlog.select(*keys).schema)
        self._folder, self._keys = folder, keys
        self._table = reader.parquet(folder, recursiveFileLookup=True)

    def split(self, df: DataFrame) -> list[DataFrame]:
        """Split `df` into rows with unregistered (small) keys and registered (large) keys."""
        large_keys = broadcast_if_small(self._table)
        return [
            null_safe_join(df, large_keys, self._keys, how)
            for how in ("left_anti", "left_semi")
        ]

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Register the keys in `df`, effective from the next micro-batch."""
        new_keys = null_safe_join(
            df.select(*self._keys).distinct(), self._table, self._keys, "left_anti"
        )
        if new_keys.isEmpty():
            return
        append_batch(new_keys, self._folder, batch_id)
        # Refreshing a view updates the cached file listing in every plan that shares its table.
        catalog = self._table.sparkSession.catalog
        view_name = f"outgrown_{uuid.uuid4().hex}"
        self._table.createTempView(view_name)
        catalog.refreshTable(view_name)
        catalog.dropTempView(view_name)
