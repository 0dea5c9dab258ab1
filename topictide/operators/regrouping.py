"""Incrementally reassign documents to their nearest centroid.

Each document stores the `distance` to its centroid and a `horizon`, a lower bound on the distance
to any other centroid. The bound still holds for centroids that a step did not change, so existing
documents are searched only against those that moved. A best candidate safely within the horizon is
the nearest in the whole model. Only new documents and ambiguous cases are searched against all
centroids, and the result is identical to a full search.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from topictide.kernels.geometry import ROUNDING_TOLERANCE
from topictide.operators.documents import get_latest_versions
from topictide.operators.groups import broadcast_if_small
from topictide.operators.nearest import (
    NeighbourSearch,
    SearchOptions,
    compute_centroids,
)
from topictide.session import HIGH_COMPRESSION_CODEC, stage

PLACEMENT_SCHEMA = "uuid string, first_seq bigint, last_seq bigint, label bigint, distance double, horizon double"

_ARRIVAL_COLUMNS = ["uuid", "seq"]
_RANKING_FIELDS = ("distance", "cf_id")


def regroup_documents(
    arrivals: DataFrame, previous_placements: DataFrame, model: DataFrame, tie: float
) -> DataFrame:
    """Assign each document's latest version to its nearest centroid, as `PLACEMENT_SCHEMA` rows.

    Args:
        arrivals: All arrivals so far, as (seq, uuid, vector, is_new); `is_new` flags those from
            the current step.
        previous_placements: The result of the previous step.
        model: The cluster summaries; `moved` flags those created or updated in this step.
        tie: The tolerance for equal distances.
    """
    scopes = when(col("moved"), lit([True, False])).otherwise(lit([True]))
    centroids = compute_centroids(model, explode(scopes).alias("in_full"))
    search = NeighbourSearch(centroids, ["in_full"], SearchOptions(2, tie))

    # Including superseded versions is cheaper than shuffling vectors to deduplicate them first.
    vectors = arrivals.select(
        *_ARRIVAL_COLUMNS, "vector", col("is_new").alias("in_full")
    )
    latest = get_latest_versions(
        search.find(vectors, _ARRIVAL_COLUMNS), [], ["in_full", "neighbours"]
    )
    placements = stage(
        _compare_with_previous_centroid(latest, previous_placements, model, tie),
        codec=HIGH_COMPRESSION_CODEC,
    )
    ambiguous = placements.filter(~col("sure")).select("uuid", "first_seq", "last_seq")
    if ambiguous.isEmpty():
        return placements.drop("sure")

    ambiguous_versions = broadcast_if_small(
        ambiguous.withColumn("seq", col("last_seq"))
    )
    full_results = search.find(
        vectors.join(ambiguous_versions, _ARRIVAL_COLUMNS).withColumn(
            "in_full", lit(True)
        ),
        _ARRIVAL_COLUMNS,
    )
    resolved = _select_placement_columns(full_results.dropDuplicates(["uuid"]))
    return placements.filter("sure").drop("sure").unionByName(resolved)


def _compare_with_previous_centroid(
    latest: DataFrame, previous_placements: DataFrame, model: DataFrame, tie: float
) -> DataFrame:
    """Pick each document's nearest candidate, including its previous centroid if unchanged.

    The `sure` column is false for documents that still need a full search.
    """
    moved_flags = model.select(col("cf_id").alias("label"), "moved")
    previous = previous_placements.select("uuid", "label", "distance", "horizon").join(
        moved_flags, "label"
    )
    previous_candidate = when(
        ~col("moved"), struct("distance", col("label").alias("cf_id"))
    )
    candidates = transform(
        "neighbours",
        lambda x: struct(*(x[name].alias(name) for name in _RANKING_FIELDS)),
    )
    is_full_search = col("in_full")
    compared = latest.join(previous, "uuid", "left").withColumns(
        {
            "neighbours": when(is_full_search, candidates).otherwise(
                sort_array(array_compact(array_append(candidates, previous_candidate)))
            ),
            "old_horizon": when(~is_full_search, col("horizon")),
        }
    )
    placements = _select_placement_columns(compared, "in_full", "old_horizon")
    placements = placements.withColumn("horizon", least("horizon", "old_horizon"))
    is_unambiguous = col("distance") + 2 * (tie + math.sqrt(ROUNDING_TOLERANCE)) < col(
        "horizon"
    )
    return placements.withColumn("sure", is_full_search | is_unambiguous).drop(
        "in_full", "old_horizon"
    )


def _select_placement_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    def get_distance(index: int) -> Column:
        return coalesce(get("neighbours", index)["distance"], lit(math.inf))

    return df.select(
        "uuid",
        "first_seq",
        "last_seq",
        get("neighbours", 0)["cf_id"].alias("label"),
        get_distance(0).alias("distance"),
        get_distance(1).alias("horizon"),
        *extra_cols,
    )
