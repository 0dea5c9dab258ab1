"""Filtering and cleaning for a corpus of posts (post_id, category, split_name, text)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from topictide.functions.text import strip_boilerplate

# Newsgroups published by default. The test split has one additional category.
TRAIN_CATEGORIES = ("alt.atheism", "rec.sport.hockey", "sci.med", "talk.politics.guns")
TEST_CATEGORIES = (*TRAIN_CATEGORIES, "comp.graphics")


def select_categories(
    corpus: DataFrame, categories: Iterable[str], split: str | None = None
) -> DataFrame:
    """Filter by category and optional split, adding the 0-based sorted category index as `target`."""
    names = sorted(set(categories))
    filtered = corpus.filter(col("category").isin(names))
    if split is not None:
        filtered = filtered.filter(col("split_name") == split)
    position = array_position(lit(names).cast("array<string>"), col("category"))
    return filtered.withColumn("target", (position - 1).cast("int"))


def clean_posts(corpus: DataFrame) -> DataFrame:
    """Strip boilerplate from each post. Null texts become empty strings."""
    return corpus.withColumn("text", coalesce(strip_boilerplate(col("text")), lit("")))


def take_documents(corpus: DataFrame, count: int) -> DataFrame:
    """Return the first `count` posts by `post_id` for a trial run, numbered from 1 in `place`."""
    first_posts = corpus.orderBy("post_id").limit(count)
    posts = collect_list(struct("post_id", struct("*").alias("post")))
    return (
        first_posts.agg(sort_array(posts).alias("posts"))
        .select(posexplode("posts.post").alias("position", "post"))
        .select("post.*", (col("position") + 1).alias("place"))
    )
