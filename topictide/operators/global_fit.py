"""Fit a single model over the whole dataset in parallel.

At each level, summaries are partitioned by direction into bounded blocks and merged within each
block. The results are repartitioned for the next level. Multiple blocks are used at any input size,
and there is no final single-task merge. Every merge respects the radius threshold, and the result
is independent of input partitioning and memory limits, but differs from a sequential fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from topictide.functions.vectors import summary_mean, summary_variance
from topictide.kernels.arrow import to_list_array
from topictide.kernels.fold import Summaries, merge_into_summaries
from topictide.operators.cells import train_cells
from topictide.operators.fitting import SUMMARY_COLUMNS
from topictide.operators.groups import (
    Columns,
    Transform,
    apply_to_groups,
    broadcast_if_small,
    null_safe_join,
)
from topictide.operators.nearest import NeighbourSearch, compute_centroids
from topictide.session import stage
from topictide.settings import DEFAULT_RULE, FitRule
from topictide.sources.tables import SUMMARY_SCHEMA

# Regions much smaller than a block keep all cores busy and rarely need salting.
_REGIONS_PER_BLOCK = 8


@dataclass(frozen=True)
class FitLayout:
    """Partitioning settings for a parallel fit. Like the threshold, these affect the model.

    Attributes:
        blocks: Minimum number of vector space regions per level; large inputs use more.
        block_rows: Approximate maximum number of summaries merged in one block.
        levels: Number of partition-and-merge rounds. More levels give fewer summaries.
    """

    blocks: int = 4
    block_rows: int = 32_768
    levels: int = 2

    def __post_init__(self) -> None:
        if self.blocks < 1 or self.block_rows < 2 or self.levels < 1:
            raise ValueError(
                f"a fit needs a level, a block, and two rows in it: {self}"
            )


DEFAULT_LAYOUT = FitLayout()


@dataclass(frozen=True)
class GlobalFit:
    """Per-level results of a fit. Each row lists the ids merged into it in `parts`."""

    levels: list[DataFrame]

    @property
    def model(self) -> DataFrame:
        """The final summaries (cf_id, n, linear_sum, squared_sum)."""
        return self.levels[-1].select(*SUMMARY_COLUMNS)

    @property
    def changes(self) -> DataFrame:
        """The final summaries, with `moved` true for all except unchanged prior summaries."""
        return self.levels[-1].select(*SUMMARY_COLUMNS, "moved")

    def membership(self, *extra_columns: Column | str) -> DataFrame:
        """Map each input id (`part`) to the `cf_id` and `extra_columns` of its final summary."""
        members = self.levels[-1].select(
            explode("parts").alias("part"), "cf_id", *extra_columns
        )
        for level in reversed(self.levels[:-1]):
            children = level.select(col("cf_id").alias("part"), "parts")
            members = members.join(children, "part").withColumn(
                "part", explode("parts")
            )
            members = members.drop("parts")
        return members


def fit_global(
    summaries: DataFrame,
    rule: FitRule = DEFAULT_RULE,
    prior: DataFrame | None = None,
    layout: FitLayout = DEFAULT_LAYOUT,
) -> GlobalFit:
    """Merge materialized `summaries`, which may be single vectors, into one model.

    A merged summary takes the lowest `cf_id` of its inputs. Summaries from a `prior` model can
    absorb others, but keep their ids and never merge with one another. A row that can merge into
    its nearest prior summary within the threshold is routed with that summary, to avoid
    fragmenting existing topics.
    """
    rows = summaries.select(*SUMMARY_COLUMNS, lit(False).alias("fitted"))
    if prior is not None:
        rows = rows.unionByName(
            prior.select(*SUMMARY_COLUMNS, lit(True).alias("fitted"))
        )
    rows = rows.withColumn("moved", ~col("fitted"))
    levels = []
    add_routing_vector = _make_routing_transform(prior, rule)
    for seed in range(layout.levels):
        levels.append(
            stage(
                _merge_blocks(
                    _assign_blocks(rows, add_routing_vector, layout, seed), rule
                )
            )
        )
        rows = levels[-1].drop("parts")
    return GlobalFit(levels)


def _make_routing_transform(prior: DataFrame | None, rule: FitRule) -> Transform:
    """Build a transform that adds `heading`, the vector used to route each row to a region.

    The transform's output can be read twice without repeating a shuffle.
    """
    if prior is None:
        return lambda rows: rows.withColumn("heading", col("linear_sum"))
    direction = col("linear_sum").cast("array<float>").alias("heading")
    variance = summary_variance().alias("variance")
    search = NeighbourSearch(compute_centroids(prior, direction, "n", variance))
    nearest = get("neighbours", 0)
    weight = col("n") / (col("n") + nearest["n"])
    adjusted_variance = nearest["variance"] + weight * nearest["distance"] ** 2
    within_threshold = (
        1 - weight
    ) * adjusted_variance + weight * variance <= rule.threshold**2

    def add_routing_vector(rows: DataFrame) -> DataFrame:
        points = rows.withColumn("vector", when(~col("fitted"), summary_mean()))
        routing_vector = when(within_threshold, nearest["heading"]).otherwise(direction)
        routed = search.find(points, ["cf_id"]).select(
            *rows.columns, routing_vector.alias("heading")
        )
        return routed if search.in_place else stage(routed)

    return add_routing_vector


def _assign_blocks(
    rows: DataFrame, add_routing_vector: Transform, layout: FitLayout, seed: int
) -> DataFrame:
    """Add each row's `region`, and a `salt` that splits oversized regions into blocks."""
    n_rows = rows.count()
    n_regions = max(
        layout.blocks, math.ceil(_REGIONS_PER_BLOCK * n_rows / layout.block_rows)
    )
    cells = train_cells(rows, n_rows, n_regions, seed)
    region = cells.region(col("heading"), n_regions, seed)
    assigned = add_routing_vector(rows).withColumn("region", region).drop("heading")
    if n_rows <= layout.block_rows:
        # No region can exceed the block size, so skip the per-region counts.
        return assigned.withColumn("salt", lit(0))
    # Stage only the counts so the vectors are written to disk once, in the shuffle to their block.
    salts = assigned.groupBy("region").agg(
        ceil(count("*") / layout.block_rows).alias("salt")
    )
    skewed_regions = broadcast_if_small(stage(salts.filter(col("salt") > 1)))
    salt = pmod(xxhash64("cf_id", lit(seed)), coalesce("salt", lit(1)))
    return null_safe_join(assigned, skewed_regions, ["region"], "left").withColumn(
        "salt", salt
    )


def _merge_blocks(rows: DataFrame, rule: FitRule) -> DataFrame:
    def merge_block(block: pa.Table) -> Columns:
        inputs = Summaries.from_table(block)
        n_fitted = np.count_nonzero(block["fitted"])
        trace, _ = merge_into_summaries(inputs, n_fitted, rule)
        sort_idx = np.argsort(trace.cf_id, kind="stable")
        _, first_idx, sizes = np.unique(
            trace.cf_id, return_index=True, return_counts=True
        )
        return {
            **trace.take(sort_idx[np.cumsum(sizes) - 1]).columns(),
            "fitted": first_idx < n_fitted,
            "moved": block["moved"].to_numpy()[first_idx] | (sizes > 1),
            "parts": to_list_array(inputs.cf_id[sort_idx], sizes),
        }

    schema = f"{SUMMARY_SCHEMA}, fitted boolean, moved boolean, parts array<bigint>"
    order_by = [desc("fitted"), "cf_id"]
    return apply_to_groups(
        rows, ["region", "salt"], merge_block, schema, order_by
    ).drop("region", "salt")
