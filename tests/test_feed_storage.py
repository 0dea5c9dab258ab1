"""Tests for corpus-wide feed storage when the same cluster is emitted repeatedly."""

import json
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from topictide.cli import main
from topictide.streaming.corpus_wide import CorpusClustering
from topictide.streaming.sinks import Sink

SCHEMA = "seq bigint, uuid string, text string, vector array<double>, status string"
# Synthetic test data: long random hex strings, which no codec can compress by more than half.
TEXTS = {
    f"doc{index}": random.Random(index).randbytes(20_000).hex() for index in range(10)
}
TEXT_BYTES = sum(map(len, TEXTS.values()))
STEPS = [TEXTS, {"second": "new"}, {"third": "new", "doc0": "edited"}]


def bytes_in(folder):
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


def expected_listings():
    """Yield each step's cluster members as (step, uuid, text), in order of first arrival."""
    latest_texts = {}
    for step, batch in enumerate(STEPS):
        latest_texts.update(batch)
        yield from ((step, *member) for member in latest_texts.items())


@pytest.fixture(scope="module")
def consumed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("one-topic")
    consumer = CorpusClustering(spark, f"{folder}/state", Sink(f"{folder}/feed"))
    for step, batch in enumerate(STEPS):
        indexed_docs = enumerate(batch.items(), 100 * step)
        rows = [(seq, *doc, [1.0, 0.0], "ok") for seq, doc in indexed_docs]
        consumer.take_batch(spark.createDataFrame(rows, SCHEMA), step)
    return consumer, folder


def test_text_is_stored_once_across_repeated_updates(consumed):
    consumer, folder = consumed
    feed_df = (
        consumer.updates().orderBy("step", "first_seq").select("step", "uuid", "text")
    )
    assert list(map(tuple, feed_df.collect())) == list(expected_listings())
    assert bytes_in(folder / "feed") < 1.2 * TEXT_BYTES


def test_announce_stages_each_text_once_and_writes_all_members(
    spark, consumed, tmp_path
):
    consumer, _ = consumed
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing = set(checkpoint_dir.glob("stage-*"))
    main(["announce", consumer.sink.target, str(tmp_path)], spark)
    assert (
        sum(map(bytes_in, set(checkpoint_dir.glob("stage-*")) - existing))
        < 0.8 * TEXT_BYTES
    )

    written = [
        (step, *json.loads(line.partition(". ")[2]).values())
        for step in range(len(STEPS))
        for path in sorted(tmp_path.glob(f"*/step={step}/*.txt"))
        for line in path.read_text().splitlines()
        if line.startswith(" ")
    ]
    assert written == list(expected_listings())
