"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences cover every residue modulo a
period. For any two positions, there is a common offset smaller than the period that maps both to
cover positions. Only the short n-grams (*anchors*) at cover positions are hashed, and any two
occurrences of a window contain an anchor at the same
offset (Burkhardt and Kärkkäinen, Fast Lightweight Suffix Array Construction and Checking, 2003).

Each shared anchor is then extended left and right into the full windows that contain it. These
candidates are matched on fingerprints of more than 64 bits instead of compared pairwise, so the
cost of a passage is linear rather than quadratic in its number of occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, xxhash64
from xxhash import xxh3_128_digest

from topictide.llm.collisions import find_hash_collisions, split_hashes
from topictide.llm.columns import (
    text_or_empty,
    unused_column_name,
    with_lookup,
    with_outputs,
)
from topictide.llm.shuffles import semi_join_on_key, stage_and_release_shuffles
from topictide.llm.tasks import make_batch_udf
from topictide.operators.groups import Columns

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_BYTES_PER_WORD = 4
_RESULT_FIELDS = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start:int,end:int>>",
    "kept_text": "string",
}


@dataclass(frozen=True)
class Anchors:
    """Computes anchor positions and the candidate windows of `window` words around them."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window needs at least one word")

    @property
    def period(self) -> int:
        """The largest period whose anchors span a third of a window, to limit chance matches."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (period - 1) <= 2 * self.window
        )

    @property
    def length(self) -> int:
        """The anchor length in words, chosen to fit in the window at the maximum offset."""
        return self.window - self.period + 1

    @property
    def density(self) -> float:
        """The fraction of positions that are hashed."""
        return len(DIFFERENCE_COVERS[self.period]) / self.period

    def positions(self, n_words: int) -> np.ndarray:
        """Return anchor start positions, or an empty array if the text is shorter than a window."""
        limit = n_words - self.length + 1 if n_words >= self.window else 0
        starts = np.add.outer(
            np.arange(0, limit, self.period), DIFFERENCE_COVERS[self.period]
        )
        return starts[starts < limit]

    def extensions(self, anchors: np.ndarray, n_words: int) -> np.ndarray:
        """Return the start positions of all windows that contain one of the given anchors."""
        start_mask = _coverage_mask(
            anchors - self.period + 1, self.period, n_words - self.window + 1
        )
        return np.flatnonzero(start_mask)


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    Duplicates are detected in the original input, both within and across documents, and all
    occurrences are removed. Words are split on ASCII whitespace and compared exactly. Adds
    `n_words`, `n_removed`, `removed_spans` (zero-based, half-open word ranges) and `kept_text`
    (the remaining words joined by single spaces).

    Null and empty texts have no words and an empty `kept_text`. IDs are ignored: repeated rows
    count as duplicates, so all their words are removed unless they are shorter than a window.
    """
    anchors = Anchors(window)
    text = text_or_empty(text_col).cast("binary")
    join_key = struct(xxhash64(text).alias("handle"), F.hash(text).alias("check"))
    texts = documents.select(join_key.alias("key"), text.alias("text")).select(
        "key.*", "text"
    )
    text_stats = stage_and_release_shuffles(
        texts.groupBy("handle", "check").agg(
            (count("*") > 1).alias("copied"), F.max(F.length("text")).alias("bytes")
        )
    )
    estimated_words = (text_stats.agg(F.sum("bytes")).first()[0] or 0) / _BYTES_PER_WORD
    windows = _find_repeated_windows(
        texts, _find_shared_anchors(texts, anchors, estimated_words), anchors
    )
    duplicates = windows.join(text_stats.filter("copied"), ["handle", "check"], "full")
    duplicates = stage_and_release_shuffles(
        duplicates.select(struct("handle", "check").alias("key"), "starts", "copied")
    )

    def deduplicate_batch(batch: pa.StructArray) -> list[tuple]:
        texts, starts, is_duplicate = batch.flatten()
        rows = zip(
            texts.to_pylist(), _to_numpy_arrays(starts), is_duplicate.to_pylist()
        )
        return [_remove_repeated_spans(*row, window) for row in rows]

    fields = ",".join(
        f"{name}:{data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    deduplicate_udf = make_batch_udf(
        documents.sparkSession, deduplicate_batch, f"struct<{fields}>"
    )
    input_col = unused_column_name(documents, "case")

    def build_udf_input(matched: Column) -> dict[str, Column]:
        return {input_col: struct(text, matched["starts"], matched["copied"])}

    return with_outputs(
        with_lookup(documents, join_key, duplicates, build_udf_input),
        deduplicate_udf(col(input_col)),
        lambda result: {name: result[name] for name in _RESULT_FIELDS},
    ).drop(input_col)


def _find_shared_anchors(
    texts: DataFrame, anchors: Anchors, estimated_words: float
) -> DataFrame:
    """Return the `starts` of anchors that occur more than once, grouped by text `handle`."""

    def hash_anchors(batch: pa.RecordBatch) -> Columns:
        tokenized = [text.split() for text in batch["text"].to_pylist()]
        starts = [anchors.positions(len(words)) for words in tokenized]
        hashes = _hash_windows(tokenized, starts, anchors.length)
        return {
            **split_hashes(hashes[:, 0]),
            **_build_position_columns(batch, ["handle"], starts),
        }

    schema = "key int, handle bigint, start int"
    collisions = find_hash_collisions(
        texts.drop("check"), hash_anchors, schema, estimated_words * anchors.density
    )
    return stage_and_release_shuffles(_collect_starts(collisions, "handle"))


def _find_repeated_windows(
    texts: DataFrame, shared_anchors: DataFrame, anchors: Anchors
) -> DataFrame:
    """Extend shared anchors into windows and return the `starts` of each text's duplicate windows."""

    def hash_candidates(batch: pa.RecordBatch) -> Columns:
        tokenized = [text.split() for text in batch["text"].to_pylist()]
        starts = list(
            map(
                anchors.extensions,
                _to_numpy_arrays(batch["starts"]),
                map(len, tokenized),
            )
        )
        hashes = _hash_windows(tokenized, starts, anchors.window)
        return {
            "bucket": hashes[:, 0].astype(np.int32),
            "key": hashes[:, 1].astype(np.int64),
            **_build_position_columns(batch, ["handle", "check"], starts),
        }

    estimated_windows = (
        (shared_anchors.agg(F.sum(F.size("starts"))).first()[0] or 0)
        * 2
        / anchors.density
    )
    candidates = semi_join_on_key(texts, shared_anchors, "handle").join(
        shared_anchors, "handle"
    )
    schema = "key bigint, handle bigint, check int, start int"
    return _collect_starts(
        find_hash_collisions(candidates, hash_candidates, schema, estimated_windows),
        "handle",
        "check",
    )


def _collect_starts(positions: DataFrame, *keys: str) -> DataFrame:
    """Collect start positions per text. Rows are too scattered for a map-side combine to help."""
    return (
        positions.repartition(*keys)
        .groupBy(*keys)
        .agg(collect_list("start").alias("starts"))
    )


def _build_position_columns(
    batch: pa.RecordBatch, keys: Sequence[str], starts: Sequence[np.ndarray]
) -> Columns:
    counts = [len(text_starts) for text_starts in starts]
    key_columns = {name: np.repeat(batch[name].to_numpy(), counts) for name in keys}
    return {**key_columns, "start": np.concatenate(starts).astype(np.int32)}


def _hash_windows(
    texts: Sequence[list[bytes]], starts: Sequence[np.ndarray], length: int
) -> np.ndarray:
    """Hash the `length` words at each start position, returning the hashes as two 64-bit columns."""
    digests = [
        xxh3_128_digest(b" ".join(words[start : start + length]))
        for words, text_starts in zip(texts, starts)
        for start in text_starts.tolist()
    ]
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_pylist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def _coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of `size` positions that is true within any `[start, start + length)` range."""
    size = max(size, 0)
    start_counts = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    end_counts = np.bincount(np.clip(starts + length, 0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _remove_repeated_spans(
    text: bytes, starts: np.ndarray, is_duplicate: bool | None, window: int
) -> tuple:
    words, spans = text.split(), []
    if is_duplicate and len(words) >= window:
        spans = [(0, len(words))]
    elif len(starts):
        boundaries = np.diff(
            _coverage_mask(starts, window, len(words)), prepend=False, append=False
        )
        spans = list(map(tuple, np.flatnonzero(boundaries).reshape(-1, 2).tolist()))
    kept_words, offset = [], 0
    for start, end in spans:
        kept_words += words[offset:start]
        offset = end
    kept_words += words[offset:]
    return (
        len(words),
        len(words) - len(kept_words),
        spans,
        b" ".join(kept_words).decode(errors="replace"),
    )
