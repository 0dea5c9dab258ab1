"""Tests for distributed union-find with edges spread across multiple partitions."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.support import assert_rows_equal, table
from topictide.llm.union_find import find_connected_components

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def separate_partitions(spark):
    spark.conf.set(COALESCE_PARTITIONS_KEY, False)
    yield
    spark.conf.unset(COALESCE_PARTITIONS_KEY)


def test_maps_chain_and_hub_nodes_to_component_minimum(spark, separate_partitions):
    shuffled_nodes = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(200, 999)),
    ]
    edges += [(5000, 5000), (1, 0)]
    components_df = find_connected_components(
        table(spark, edges, node=pa.int64(), other=pa.int64())
    )
    expected_components = [range(60), range(100, 160), range(200, 1000)]
    assert_rows_equal(
        components_df,
        [(node, nodes[0]) for nodes in expected_components for node in nodes[1:]],
    )
