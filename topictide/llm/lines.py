"""Corpus-wide exact and near-duplicate line removal.

Each line gets a MinHash signature of its character shingles. Candidates that match in an LSH band
are verified by exact Jaccard similarity and clustered with distributed union-find. The first line
of each cluster is kept (Broder, On the Resemblance and Containment of Documents, 1997).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import whitespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from topictide.functions.scalars import evaluate_once
from topictide.llm.columns import text_digest, text_or_empty, with_lookup, with_outputs
from topictide.llm.hashing import (
    split_into_hash_sets,
    code_points,
    mix64,
    window_hashes,
)
from topictide.llm.shuffles import stage_and_release_shuffles
from topictide.llm.similar_sets import TILE_BYTES, find_similar_groups
from topictide.operators.groups import null_safe_join

_EMPTY_HASH = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over `size`-character shingles, matching at Jaccard similarity >= `percent`.

    A line shorter than `size` is a single shingle. Two lines with similarity s collide in at least
    one of the `bands` of `rows` min-hashes with a probability of about 1 - (1 - s^rows)^bands.
    With the defaults that is 99.9% at 0.8, 99.999% at 0.85 and 0.15% at 0.2.

    Each row uses one permutation for all bands: the hash range is split into one bin per band, and
    empty bins are densified (Shrivastava, Optimal Densification for Minwise Hashing, 2017).
    """

    size: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 6

    def __post_init__(self) -> None:
        if min(self.size, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"sizes must be positive and percent from 1 to 100: {self}"
            )

    def _hashes(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lines = [text.decode(errors="replace").ljust(self.size, "\n") for text in texts]
        lengths = np.array([len(line) for line in lines])
        return window_hashes(code_points("".join(lines)), lengths, self.size)

    def shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each line's shingle set as 64-bit hashes."""
        return split_into_hash_sets(*self._hashes(texts))

    def signatures(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the band hashes in line order, and the line index of each hash."""
        hashes, counts = self._hashes(texts)
        hashes = hashes.astype(np.uint32)
        line_indices = np.arange(len(texts))
        bin_offsets = np.repeat(line_indices * self.bands, counts)
        min_hashes = np.full((self.rows, len(texts) * self.bands), _EMPTY_HASH)
        # Multiplying by an odd number permutes the 32-bit hashes.
        for row, factor in zip(
            min_hashes, mix64(np.arange(self.rows)).astype(np.uint32) | 1
        ):
            permuted = hashes * factor
            np.minimum.at(
                row, bin_offsets + ((permuted >> 16) * self.bands >> 16), permuted
            )

        signatures = np.tile(mix64(np.arange(self.bands)), len(texts))
        for row in self._densified(min_hashes.ravel()).reshape(min_hashes.shape):
            signatures = mix64(signatures + row)
        return signatures, line_indices.repeat(self.bands)

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its fixed random probe order."""
        bins = np.arange(self.bands)
        probe_orders = mix64(bins[:, None] * self.bands + bins).argsort(axis=0)
        densified = min_hashes.copy()
        empty_bins = np.flatnonzero(min_hashes == _EMPTY_HASH)
        for steps in probe_orders - bins:
            densified[empty_bins] = probed = min_hashes[
                empty_bins + steps[empty_bins % self.bands]
            ]
            empty_bins = empty_bins[probed == _EMPTY_HASH]
        return densified


def dedup_lines(
    documents: DataFrame,
    scheme: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Deduplicate lines, adding `kept_text`, `n_lines` and `removed_lines` (zero-based indices).

    Text is split on line feeds. Each group of duplicates keeps the earliest line in the document
    with the smallest id; null ids sort last, and a hash of the text breaks ties. Blank lines are
    always kept. Null text stays null and, like empty text, has no lines. Rows with the same id and
    text count as one document and get the same result. `tile_bytes` limits the text per comparison.
    """
    text = text_or_empty(text_col)
    doc_key = struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        xxhash64(text).alias("hash"),
    )
    lines = (
        documents.select(doc_key.alias("key"), split(text, "\n").alias("lines"))
        .select("key", posexplode_outer("lines").alias("line", "text"))
        .filter(ltrim("text", lit(whitespace)) != "")
    )
    line_digests = stage_and_release_shuffles(
        lines.select("key", "line", text_digest("text").alias("digest"))
    )
    num_lines = line_digests.count()
    groups = find_similar_groups(lines, scheme, num_lines * scheme.bands, tile_bytes)

    def get_removed_lines(match: Column) -> dict[str, Column]:
        return {"removed_lines": coalesce(match["lines"], array().cast("array<int>"))}

    def build_output_columns(doc_lines: Column) -> dict[str, Column]:
        kept_indices = array_except(
            sequence(lit(0), F.size(doc_lines) - 1), "removed_lines"
        )
        kept_text = array_join(transform(kept_indices, lambda i: doc_lines[i]), "\n")
        return {
            "n_lines": when(text == "", 0).otherwise(F.size(doc_lines)).cast("long"),
            "kept_text": when(isnotnull(text_col), kept_text),
        }

    annotated = with_lookup(
        documents,
        doc_key,
        _find_duplicate_lines(line_digests, groups, num_lines),
        get_removed_lines,
    )
    return with_outputs(
        annotated, evaluate_once(split(text, "\n")), build_output_columns
    )


def _find_duplicate_lines(
    line_digests: DataFrame, groups: DataFrame, num_lines: int
) -> DataFrame:
    """Stage each document `key` with the indices of its `lines` that are not first in a group."""
    duplicate_digests = (
        line_digests.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    near_duplicates = groups.select(explode(array("node", "other")), "other")
    digest_groups = duplicate_digests.withColumn("group", col("digest")).union(
        near_duplicates
    )
    digest_groups = digest_groups.groupBy("digest").agg(F.min("group").alias("group"))
    occurrences = stage_and_release_shuffles(
        null_safe_join(line_digests, digest_groups, ["digest"]).drop("digest"),
        num_lines,
    )
    position = struct("key", "line")
    first_positions = occurrences.groupBy("group").agg(F.min(position).alias("first"))
    duplicates = null_safe_join(occurrences, first_positions, ["group"]).filter(
        position != col("first")
    )
    line_indices = sort_array(collect_set("line")).alias("lines")
    return stage_and_release_shuffles(
        duplicates.groupBy("key").agg(line_indices), num_lines
    )
