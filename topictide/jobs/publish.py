"""Producer job and end-to-end pipeline from raw posts to clusters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from topictide.encoders import Encoder
from topictide.operators.corpus import TRAIN_CATEGORIES, clean_posts, select_categories
from topictide.operators.embedding import vectorize_messages
from topictide.operators.messages import MAX_MESSAGE_LENGTH, texts_to_messages
from topictide.settings import DEFAULT_RULE, FitRule
from topictide.sources.topics import read_messages, read_publications, write_messages
from topictide.streaming.corpus_wide import CorpusClustering
from topictide.streaming.sinks import Sink


def publish_corpus(
    corpus: DataFrame,
    topic: str,
    categories: Iterable[str] = TRAIN_CATEGORIES,
    split: str | None = "train",
    *,
    origin: str = "posts",
    length: int | None = MAX_MESSAGE_LENGTH,
    trial_size: int | None = None,
) -> None:
    """Clean and truncate the selected posts, then publish them as messages in `post_id` order.

    Args:
        corpus: Source posts, as returned by `load_corpus`.
        topic: Target topic. Writes to a file-based topic are idempotent per post.
        categories: Categories to publish.
        split: Dataset split to publish, or None for all splits.
        origin: Namespace that prevents post and uuid collisions with other corpora.
        length: Maximum text length in code points, or None to disable truncation.
        trial_size: If set, publish only the first `trial_size` selected posts.
    """
    selected_posts = select_categories(corpus, categories, split)
    if trial_size is not None:
        selected_posts = selected_posts.orderBy("post_id").limit(trial_size)
    messages = texts_to_messages(clean_posts(selected_posts), origin, "post_id", length)
    write_messages(messages, topic, origin)


def corpus_to_clusters(
    corpus: DataFrame,
    output_dir: str,
    encoder: Encoder,
    categories: Iterable[str] = TRAIN_CATEGORIES,
    split: str | None = "train",
    rule: FitRule = DEFAULT_RULE,
) -> DataFrame:
    """Publish to `<output_dir>/topic`, then cluster with a single model into `<output_dir>/feed`.

    Returns:
        The `post_id`, `category`, `cluster_id` and `n_documents` for each published post.
    """
    spark = corpus.sparkSession
    topic = f"{output_dir}/topic"
    publish_corpus(corpus, topic, categories, split)
    consumer = CorpusClustering(
        spark, f"{output_dir}/state", Sink(f"{output_dir}/feed"), rule
    )
    consumer.run(vectorize_messages(read_messages(spark, topic), encoder))
    posts = (
        read_publications(spark, topic)
        .select("source_id", "seq")
        .toDF("post_id", "first_seq")
    )
    clustered = consumer.documents().join(posts, "first_seq")
    return corpus.join(clustered, "post_id").select(
        "post_id", "category", "cluster_id", "n_documents"
    )
