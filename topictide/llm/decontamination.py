"""Detect benchmark contamination in documents using word-level Wu-Manber search.

A shift table keyed on the last few words at the cursor skips positions where no pattern can end.
At the remaining positions, a hash of those words and the first word selects a bucket of candidate
patterns, which are verified by direct comparison (Wu and Manber, A Fast Algorithm for
Multi-Pattern Searching, 1994).

The benchmark is measured and broadcast in shards of bounded size, with one corpus scan per shard.
A benchmark that fits in a single shard needs no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from topictide.llm.columns import (
    text_digest,
    text_or_empty,
    unused_column_name,
    with_lookup,
    with_outputs,
)
from topictide.llm.tasks import WorkerSingleton, make_batch_udf
from topictide.operators.groups import stack
from topictide.session import stage

Words = tuple[bytes, ...]

# Lowercase A-Z and treat all non-alphanumeric ASCII characters as word separators.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_BLOCK_WORDS = 3
_MATCHES_SCHEMA = "struct<n_words:bigint, spans:array<struct<start:int,end:int>>, items:array<string>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 * 1024 * 1024,
    text_col: str = "text",
) -> DataFrame:
    """Add columns describing each full text's n-gram overlap with `benchmark` (item_id, text).

    An n-gram is `window` consecutive words of an item, or all words of a shorter item. The added
    columns are `n_words`, `hit_words` (zero-based positions), `n_hit`, `item_ids` (sorted as
    strings) and `contaminated`, which is true when at least one word and at least `min_percent`
    percent of all words match. Each worker needs about 100 times `shard_bytes` of memory; the shard
    size does not affect the result.

    Null and empty texts have no words, in either input. Items that share an id count as one. An
    item with a null id still matches but is not listed. Duplicate documents get identical results.
    """
    text = text_or_empty(text_col)
    *other_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)

    def build_outputs(matches: Column) -> dict[str, Column]:
        positions = transform(
            matches["spans"], lambda span: sequence(span["start"], span["end"] - 1)
        )
        hit_words = sort_array(array_distinct(flatten(positions)))
        n_hit = size(hit_words).cast("long")
        return {
            "n_words": matches["n_words"],
            "hit_words": hit_words,
            "n_hit": n_hit,
            "item_ids": sort_array(array_distinct(matches["items"])),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * matches["n_words"]),
        }

    matches_col = unused_column_name(documents, "findings")
    annotated = documents.withColumn(
        matches_col, _search_shard(text, last_shard, window)
    )
    if other_shards:
        lookup_df = _find_matches_by_text(
            documents.select(text.alias("text")), other_shards, window
        )
        annotated = with_lookup(
            annotated,
            text_digest(text),
            lookup_df,
            lambda extra: {matches_col: _merge_matches(col(matches_col), extra)},
        )
    return with_outputs(annotated, col(matches_col), build_outputs).drop(matches_col)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items = items.filter(col("text") != "").distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [items.filter(shard_id == i) for i in range(n_shards)]


def _search_shard(text: Column, shard: DataFrame, window: int) -> Column:
    spark = shard.sparkSession
    index = WorkerSingleton(
        spark, ItemIndex, [tuple(item) for item in shard.collect()], window
    )
    search_udf = make_batch_udf(
        spark,
        lambda texts: list(map(index.get().search, texts.to_pylist())),
        _MATCHES_SCHEMA,
    )
    return search_udf(text.cast("binary"))


def _find_matches_by_text(
    texts: DataFrame, shards: Iterable[DataFrame], window: int
) -> DataFrame:
    """Search each shard in turn, materializing only non-empty matches, and group by text digest."""

    def stage_matches(shard: DataFrame) -> DataFrame:
        matches = _search_shard(col("text"), shard, window).alias("found")
        hits = texts.select(text_digest("text").alias("key"), matches).filter(
            size("found.spans") > 0
        )
        return stage(hits.distinct())

    aggs = [
        flatten(collect_list(f"found.{field}")).alias(field)
        for field in ("spans", "items")
    ]
    return stack(*map(stage_matches, shards)).groupBy("key").agg(*aggs)


def _merge_matches(matches: Column, extra: Column) -> Column:
    merged = matches
    for field in ("spans", "items"):
        merged = merged.withField(
            field, coalesce(concat(matches[field], extra[field]), matches[field])
        )
    return merged


def _words(text: bytes) -> Words:
    return tuple(text.translate(_NORMALIZATION_TABLE).split())


class WuManber:
    """Multi-pattern matcher for word sequences. The shortest pattern bounds the maximum shift."""

    def __init__(self, patterns: Collection[Words]) -> None:
        """Build the shift and hash tables from pattern suffixes of the minimum pattern length."""
        self._span = min_length = min(map(len, patterns))
        self._block = block_size = min(_BLOCK_WORDS, (min_length + 1) // 2)
        self._shifts: dict[Words, int] = {}
        self._buckets: dict[int, list[Words]] = {}
        for pattern in patterns:
            for shift in range(min_length - block_size + 1):
                end = len(pattern) - shift
                block = pattern[end - block_size : end]
                if shift < self._shifts.get(block, min_length):
                    self._shifts[block] = shift
            self._buckets.setdefault(
                hash((pattern[-min_length], pattern[-block_size:])), []
            ).append(pattern)

    def occurrences(self, words: Words) -> Iterator[tuple[int, Words]]:
        """Yield (start, pattern) for every match, including overlapping ones."""
        min_length = self._span
        block_size = self._block
        get_shift = self._shifts.get
        end = min_length
        n_words = len(words)
        max_shift = min_length - block_size + 1
        while end <= n_words:
            suffix = words[end - block_size : end]
            shift = get_shift(suffix, max_shift)
            if not shift:
                for pattern in self._buckets.get(
                    hash((words[end - min_length], suffix)), ()
                ):
                    start = end - len(pattern)
                    if start >= 0 and words[start:end] == pattern:
                        yield start, pattern
            end += shift or 1


class ItemIndex:
    """Inverted index from n-grams to item ids for one benchmark shard."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int) -> None:
        """Index `items`, with separate matchers for short ones so they do not slow down the rest."""
        self._owners = defaultdict(list)
        for item_id, text in items:
            if words := _words(text.encode()):
                starts = range(max(len(words) - window, 0) + 1)
                for pattern in {words[start : start + window] for start in starts}:
                    self._owners[pattern].append(item_id)
        by_length = defaultdict(list)
        for pattern in self._owners:
            by_length[len(pattern).bit_length()].append(pattern)
        self._searchers = [WuManber(patterns) for patterns in by_length.values()]

    def search(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Return the word count, disjoint spans of matched words and matching item ids for `text`."""
        words = _words(text)
        matches = sorted(
            hit for searcher in self._searchers for hit in searcher.occurrences(words)
        )
        spans = []
        for start, pattern in matches:
            end = start + len(pattern)
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(end, spans[-1][1])
            else:
                spans.append((start, end))
        patterns = {pattern for _, pattern in matches}
        item_ids = {
            item_id for pattern in patterns for item_id in self._owners[pattern]
        }
        return len(words), spans, list(item_ids - {None})
