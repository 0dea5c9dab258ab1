"""Deduplication and upserts for the document store, which keeps the latest row per key and uuid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when


def get_latest_versions(
    updates: DataFrame, keys: Sequence[str], content_cols: Sequence[str]
) -> DataFrame:
    """Return `first_seq`, `last_seq` and the latest `content_cols` for each key and uuid."""
    return updates.groupBy(*keys, "uuid").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        *[max_by(name, "seq").alias(name) for name in content_cols],
    )


def upsert_documents(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert incoming records into the document store in a single aggregation.

    Args:
        existing: (keys, uuid, first_seq, text, vector, cluster_id), one row per document.
        updates: (keys, uuid, seq, text, vector), may contain duplicates.
        keys: The columns that, together with uuid, uniquely identify a document.

    Returns:
        The columns of `existing`, plus an `outcome` of `inserted`, `updated` or `kept`. The text and
        vector come from the latest record; existing `first_seq` and `cluster_id` are preserved.
    """
    widened = existing.withColumn("vector", col("vector").cast("array<double>"))
    versions = widened.unionByName(
        updates.select(*keys, "uuid", "seq", "text", "vector"), allowMissingColumns=True
    )
    # Existing rows have a null seq. Null struct fields sort first, so updates take precedence.
    merged = versions.groupBy(*keys, "uuid").agg(
        F.min("first_seq").alias("stored_seq"),
        F.min("seq").alias("arrival_seq"),
        max_by(struct("text", "vector"), struct("seq")).alias("latest"),
        F.max("cluster_id").alias("cluster_id"),
    )
    outcome = (
        when(col("stored_seq").isNull(), "inserted")
        .when(col("arrival_seq").isNull(), "kept")
        .otherwise("updated")
    )
    return merged.select(
        *keys,
        "uuid",
        coalesce("stored_seq", "arrival_seq").alias("first_seq"),
        "latest.*",
        "cluster_id",
        outcome.alias("outcome"),
    )
