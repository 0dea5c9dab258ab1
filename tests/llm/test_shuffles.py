"""Test that small intermediate tables are not written as one file per shuffle partition."""

import pyarrow as pa
import pytest

from tests.llm.support import assert_rows_equal, documents, random_text, table
from topictide.llm.lines import dedup_lines
from topictide.llm.shuffles import stage_and_release_shuffles
from topictide.llm.union_find import find_connected_components


@pytest.fixture
def cores(spark):
    """Yield the core count, with three shuffle partitions per core and AQE coalescing disabled."""
    n_cores = spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.shuffle.partitions": 3 * n_cores,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield n_cores
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_large_table_writes_one_file_per_partition(spark, cores):
    df = spark.range(100 * cores).repartition("id")
    assert len(stage_and_release_shuffles(df, 10**9).inputFiles()) == 3 * cores


def test_small_graph_writes_at_most_one_file_per_core(spark, cores):
    edges = [(node, 0) for node in range(1, 500)]
    components_df = find_connected_components(
        table(spark, edges, node=pa.int64(), other=pa.int64())
    )
    assert len(components_df.inputFiles()) <= cores
    assert_rows_equal(components_df, edges)


def test_small_line_dedup_writes_at_most_one_file_per_core(spark, cores):
    rows = [
        (doc_id, f"{random_text(doc_id, 20)}\n{random_text(-999, 20)}")
        for doc_id in range(200)
    ]
    result_df = dedup_lines(documents(spark, rows)).select("doc_id", "removed_lines")
    assert len(result_df.inputFiles()) <= cores
    assert_rows_equal(
        result_df, [(doc_id, [1] if doc_id else []) for doc_id, _ in rows]
    )
