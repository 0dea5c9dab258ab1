"""Tests for log snapshots and cleanup of a large key's intermediate log."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col

from topictide.operators.fitting import fit_clusters
from topictide.session import releasing_stages
from topictide.sources.commits import list_partition_numbers
from topictide.streaming.snapshots import read_latest_before


def test_snapshots_skip_old_partitions_and_replay_consistently(spark, tmp_path):
    partitions_read = []

    def read_log(partitions):
        """Return a log in which each partition updates two of four documents."""
        partitions_read.extend(partitions)
        steps = spark.range(
            2 * partitions.start, 2 * partitions.stop, numPartitions=1
        ).toDF("step")
        return steps.withColumn("document", col("step") % 4)

    for partition in [*range(9), 8, 2]:
        partitions_read.clear()
        latest = read_latest_before(partition, read_log, ["document"], str(tmp_path))
        assert (
            sorted(row.step for row in latest.collect())
            == list(range(2 * partition))[-4:]
        )
        assert len(partitions_read) <= 3
    assert list_partition_numbers(spark, f"{tmp_path}/before") == [1, 3, 6]


def test_sliced_fit_log_is_cleaned_up(spark, limits):
    limits(taskRows=4)
    arrivals = spark.range(6).selectExpr(
        "'a' AS feed", "id AS seq", "array(1D, 0D) AS vector"
    )
    with releasing_stages():
        model = fit_clusters(arrivals, ["feed"])
        log_files = [Path(urlparse(uri).path) for uri in model.inputFiles()]
        assert model.first().n == 6
        assert log_files and all(file.exists() for file in log_files)
    assert not any(file.exists() for file in log_files)
