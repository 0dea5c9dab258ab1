"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

Similar sets have similar sizes, so within a size band their symmetric difference is bounded.
Shingles are hashed into more than half that many partitions, so some partition contains at most
one difference. Each partition is split into three parts and each pair of parts forms a signature,
one of which excludes the difference (Arasu, Ganti and Kaushik, Efficient Exact Set-Similarity
Joins, 2006).

A few extra partitions make similar sets share several signatures. Each set can then prune its
sparsest signatures, which unrelated texts would share by chance, without causing false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    isnull,
    octet_length,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from topictide.llm.columns import (
    text_digest,
    text_or_empty,
    unused_column_name,
    with_lookup,
)
from topictide.llm.hashing import split_into_hash_sets, mix64, window_hashes
from topictide.llm.shuffles import stage_and_release_shuffles
from topictide.llm.similar_sets import (
    TILE_BYTES,
    iter_shingle_sets,
    find_similar_groups,
)
from topictide.llm.tasks import make_batch_udf
from topictide.llm.union_find import with_group
from topictide.operators.groups import null_safe_join

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_PARTS_PER_PARTITION = 3
# Partitions per allowed difference: 1/2 is required, and the excess enables signature pruning.
_PARTITION_SHARE = 9 / 16
_BYTES_PER_WORD = 4


@dataclass(frozen=True)
class PartEnum:
    """PartEnum scheme over `size`-word shingles, matching at Jaccard similarity >= `percent`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `size`
    words forms a single shingle.
    """

    size: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.size < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"size must be positive and percent from 1 to 100: {self}")

    def shingles(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's shingle set as 64-bit hashes."""
        words, lengths = [], []
        for text in texts:
            if text_words := text.lower().split():
                text_words += [b""] * (self.size - len(text_words))
            words += text_words
            lengths.append(len(text_words))
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        return split_into_hash_sets(
            *window_hashes(word_hashes, np.array(lengths), self.size)
        )

    def signatures(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of `texts` and the text index of each signature."""
        return self.sign(self.shingles(texts))

    def sign(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute signatures for each set's size band, and the next if it could contain a match."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        upper_bounds = [0]
        max_match_size = self._largest_partner(int(sizes.max()))
        while upper_bounds[-1] < max_match_size:
            upper_bounds.append(self._largest_partner(upper_bounds[-1] + 1))
        bands, max_bands = np.searchsorted(
            upper_bounds, [sizes, self._largest_partner(sizes)]
        )
        set_indices = np.concatenate(
            [np.arange(len(sets)), np.flatnonzero(max_bands > bands)]
        )
        band_limits = np.take(
            upper_bounds, np.concatenate([bands, max_bands[max_bands > bands]])
        )
        signatures, positions = self._sign_in_bands(
            [sets[i] for i in set_indices], band_limits
        )
        return signatures, set_indices[positions]

    def _largest_partner(self, size):
        return 100 * size // self.percent

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between two matching sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _sign_in_bands(
        self, sets: Sequence[np.ndarray], band_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each set's signatures for the size band ending at its `band_limits` value."""
        hashes = np.concatenate(sets)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        num_partitions = (
            self._differences(band_limits, band_limits) * _PARTITION_SHARE
        ).astype(int) + 1
        num_parts = num_partitions * _PARTS_PER_PARTITION
        offsets = np.cumsum(num_parts) - num_parts
        set_indices = np.repeat(np.arange(len(sets)), num_parts)
        positions = np.arange(len(set_indices)) - offsets[set_indices]

        part_indices = offsets.repeat(sizes) + (
            (hashes >> 32).view(np.int64) * num_parts.repeat(sizes) >> 32
        )
        hash_sums = np.zeros(len(set_indices), np.uint64)
        np.add.at(hash_sums, part_indices, hashes)
        signatures = mix64(
            _leave_one_out(hash_sums)
            + mix64(positions + (band_limits[set_indices] << 32))
        )
        shingle_counts = _leave_one_out(
            np.bincount(part_indices, minlength=len(set_indices))
        )

        # The first difference in a partition changes two signatures; a second can change the third.
        # All sets rank signatures the same way, so neither set prunes their best shared signature.
        max_differences = self._differences(
            sizes, np.minimum(band_limits, self._largest_partner(sizes))
        )
        min_shared = (
            num_parts - max_differences - np.minimum(max_differences, num_partitions)
        )
        kept_indices = np.lexsort((shingle_counts, set_indices))[
            positions >= min_shared[set_indices] - 1
        ]
        return signatures[kept_indices], set_indices[kept_indices]


def _leave_one_out(part_values: np.ndarray) -> np.ndarray:
    """For each part, sum the other parts in its partition."""
    by_partition = part_values.reshape(-1, _PARTS_PER_PARTITION)
    return (by_partition.sum(axis=1, keepdims=True) - by_partition).ravel()


def jaccard_components(
    documents: DataFrame,
    scheme: PartEnum = PartEnum(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster similar documents, adding `n_shingles`, `component_id` and `component_size`.

    Each connected component of the similarity graph takes its smallest non-null id, if any. Null,
    empty and whitespace-only texts have no shingles and match nothing. Duplicate rows count as
    ordinary exact duplicates, while rows that share only an id are separate documents.
    `tile_bytes` limits the text per comparison and does not affect the result.
    """

    def count_shingles(texts: pa.BinaryArray) -> list[int]:
        return [len(shingle_set) for shingle_set in iter_shingle_sets(texts, scheme)]

    count_shingles_udf = make_batch_udf(
        documents.sparkSession, count_shingles, "bigint"
    )
    return with_lookup(
        documents.withColumn(
            "n_shingles", count_shingles_udf(text_or_empty(text_col).cast("binary"))
        ),
        _exact_duplicate_key(id_col, text_col),
        _find_components(documents, scheme, id_col, text_col, tile_bytes),
        lambda match: {
            "component_id": match["leader"]["id"],
            "component_size": match["size"],
        },
    )


def drop_near_duplicates(
    documents: DataFrame,
    scheme: PartEnum = PartEnum(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component of `jaccard_components`.

    Ties between different texts go to the lowest digest; ties between duplicate rows are arbitrary.
    """
    components = _find_components(documents, scheme, id_col, text_col, TILE_BYTES)
    key_col = unused_column_name(documents, "key")
    rank_col = unused_column_name(documents, "place")
    canonical_keys = components.filter(col("key") == col("leader.key")).select(
        col("key").alias(key_col)
    )
    # Spark keeps only the first row per key in each task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(asc_nulls_last(id_col))
    )
    ranked = documents.withColumn(
        key_col, _exact_duplicate_key(id_col, text_col)
    ).withColumn(rank_col, row_number)
    return (
        ranked.filter(col(rank_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _exact_duplicate_key(id_col: str, text_col: str) -> Column:
    """Build the exact deduplication key. Blank texts include their id so they stay distinct."""
    text = text_or_empty(text_col)
    id_suffix = when(text.rlike(_WORD_CHAR_PATTERN), "").otherwise(
        text_or_empty(id_col)
    )
    return concat(text_digest(text), id_suffix.cast("binary"))


def _find_components(
    documents: DataFrame, scheme: PartEnum, id_col: str, text_col: str, tile_bytes: int
) -> DataFrame:
    """Map each exact-duplicate `key` to its component's `leader` (id, key) and `size`."""
    text = text_or_empty(text_col)
    key_stats = stage_and_release_shuffles(
        documents.groupBy(_exact_duplicate_key(id_col, text_col).alias("key")).agg(
            F.min(id_col).alias("id"),
            count("*").alias("copies"),
            F.max(octet_length(text)).alias("bytes"),
        )
    )
    estimated_words = (key_stats.agg(F.sum("bytes")).first()[0] or 0) / _BYTES_PER_WORD
    estimated_signatures = (
        estimated_words * 3 * (100 - scheme.percent) / scheme.percent
        + key_stats.count()
    )
    texts = documents.select(text.alias("text")).filter(
        col("text").rlike(_WORD_CHAR_PATTERN)
    )
    grouped = with_group(
        key_stats,
        find_similar_groups(texts, scheme, estimated_signatures, tile_bytes),
        "key",
    )
    components = grouped.groupBy("group").agg(
        F.min(struct(isnull("id").alias("unnamed"), "id", "key")).alias("leader"),
        F.sum("copies").alias("size"),
    )
    return null_safe_join(grouped, components, ["group"]).select(
        "key", "leader", "size"
    )
