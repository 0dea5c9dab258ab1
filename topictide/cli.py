"""Group texts into topics as they arrive, under cluster ids that stay stable."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from topictide.encoders import BigramEncoder, Encoder, SentenceEncoder
from topictide.jobs.announce import announce_updates
from topictide.jobs.backfill import backfill_daily_updates
from topictide.jobs.decode import decode_to_tables
from topictide.jobs.expire import expire_saved_state
from topictide.jobs.publish import corpus_to_clusters, publish_corpus
from topictide.jobs.republish import republish_quarantine
from topictide.jobs.resume import reembed_saved_state, resume_saved_state
from topictide.operators.corpus import TRAIN_CATEGORIES
from topictide.operators.embedding import normalize_embeddings, vectorize_messages
from topictide.operators.messages import MAX_MESSAGE_LENGTH
from topictide.operators.validity import filter_valid
from topictide.plans import (
    consumers,
    feed,
    identity,
    insight,
    intake,
    modelling,
    producer,
)
from topictide.session import build_session
from topictide.settings import DEFAULT_RULE, TEXT_RULE, FitRule
from topictide.sources.commits import write_version
from topictide.sources.corpus import load_corpus
from topictide.sources.state import FEED, read_state
from topictide.sources.tables import DIMENSION, SCHEMAS
from topictide.sources.topics import (
    is_kafka_topic,
    read_messages,
    read_published_messages,
)
from topictide.streaming.corpus_wide import (
    CorpusClustering,
    read_feed,
    read_feed_members,
    read_feed_texts,
)
from topictide.streaming.keyed import cluster_texts, read_update_documents
from topictide.streaming.sinks import Sink

NAMED_QUERIES = {
    name: query
    for module in (producer, intake, consumers, modelling, identity, feed, insight)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Clean and shorten the posts of a corpus, and publish them to a topic."""
    options = {
        "origin": args.origin,
        "length": args.length,
        "trial_size": args.trial_size,
    }
    publish_corpus(
        _load_corpus_from_args(spark, args),
        args.target,
        args.categories,
        args.split,
        **options,
    )


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Sort a folder of messages into documents and a quarantine."""
    decode_to_tables(
        read_published_messages(spark, args.source), args.target, strict=args.strict
    )


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Cluster a topic's messages with one distributed model."""
    consumer = CorpusClustering(
        spark, args.state, _build_sink(args), _build_text_rule(args), args.daily
    )
    messages = read_messages(spark, args.source, args.batch_limit)
    consumer.run(vectorize_messages(messages, _build_encoder(args)))


def _consume_by_key(spark: SparkSession, args: Namespace) -> None:
    """Cluster a topic's messages one by one, with a model for each key."""
    messages = read_messages(spark, args.source, args.batch_limit)
    backlog = (
        None
        if is_kafka_topic(args.source)
        else read_published_messages(spark, args.source)
    )
    job = cluster_texts(
        messages,
        _build_sink(args),
        _build_encoder(args),
        args.keys,
        _build_text_rule(args),
        backlog,
    )
    job.result()


def _tail(spark: SparkSession, args: Namespace) -> None:
    """Show the last updates that either consumer wrote, each with its documents."""
    updates = spark.read.parquet(f"{args.source}/updates")
    # The corpus-wide feed includes cluster members; the keyed feed stores them in separate tables.
    if "through" in updates.columns:
        order_col = "step"
        update_keys = ["step", "cluster_id"]
        latest_updates = (
            updates.select(*update_keys)
            .distinct()
            .orderBy(desc(order_col), "cluster_id")
        )
        members = read_feed(spark, args.source).join(
            latest_updates.limit(args.updates), update_keys
        )
    else:
        order_col = "seq"
        latest_updates = updates.orderBy(desc(order_col), "cluster_id").limit(
            args.updates
        )
        members = read_update_documents(latest_updates, args.source, args.keys)
    sorted_members = members.orderBy(desc(order_col), "cluster_id", "first_seq")
    sorted_members.select(order_col, "heading", "uuid", "text").show(
        args.rows, truncate=False
    )


def _announce(spark: SparkSession, args: Namespace) -> None:
    """Write the feed of consume as text files for readers, a folder for each step."""
    members = read_feed_members(spark, args.source)
    texts = read_feed_texts(spark, args.source)
    announce_updates(members, args.target, texts)


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Repair a folder's invalid messages from their payloads, and publish them again."""
    republish_quarantine(
        read_published_messages(spark, args.source), args.target, args.quarantine
    )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Copy a saved state without its old documents, keeping the ids of surviving clusters."""
    expire_saved_state(read_state(spark, args.source), args.before, args.target)


def _end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Publish a corpus and cluster it, with the topic, the state and the feed in one folder."""
    job_args = (args.categories, args.split, _build_text_rule(args))
    corpus_to_clusters(
        _load_corpus_from_args(spark, args),
        args.target,
        _build_encoder(args),
        *job_args,
    ).show()


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Merge a backlog of embedded arrivals into a saved state."""
    state = read_state(spark, args.state)
    resume_saved_state(
        state, _arrivals(spark, args), args.target, FitRule(args.threshold)
    )


def _reembed(spark: SparkSession, args: Namespace) -> None:
    """Move a saved state to another encoder."""
    state = read_state(spark, args.source)
    reembed_saved_state(
        state, _build_encoder(args), args.target, _build_text_rule(args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild each feed's daily updates from stored embedded arrivals."""
    arrivals = filter_valid(_arrivals(spark, args))
    backfill_daily_updates(arrivals, args.target, FEED, FitRule(args.threshold))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    result = NAMED_QUERIES[args.name](spark, args.source)
    if args.target:
        write_version(result, args.target)
    else:
        result.show()


def _load_corpus_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_corpus(spark, args.source, args.format)


def _arrivals(spark: SparkSession, args: Namespace) -> DataFrame:
    embedded_docs = spark.read.schema(SCHEMAS["embedded_docs"]).parquet(args.source)
    return normalize_embeddings(embedded_docs, args.dimension or DIMENSION)


def _build_encoder(args: Namespace) -> Encoder:
    encoder_kwargs = {"dimension": args.dimension} if args.dimension else {}
    if args.model:
        return SentenceEncoder(args.model, **encoder_kwargs)
    return BigramEncoder(never_zero=True, **encoder_kwargs)


def _build_text_rule(args: Namespace) -> FitRule:
    return FitRule(args.threshold, TEXT_RULE.tie)


def _build_sink(args: Namespace) -> Sink:
    return Sink(args.target, args.checkpoint, args.interval)


def _build_parser() -> ArgumentParser:
    path_opts, corpus_opts, fit_opts, encoder_opts, stream_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    path_opts.add_argument(
        "source", help="what to read; a topic is a folder or kafka://servers/name"
    )
    path_opts.add_argument("target", help="where to write")
    corpus_opts.add_argument("--format", default="parquet", help="parquet, json or csv")
    corpus_opts.add_argument("--categories", nargs="+", default=TRAIN_CATEGORIES)
    corpus_opts.add_argument("--split", default="train")
    fit_opts.add_argument(
        "--threshold", type=float, default=DEFAULT_RULE.threshold, help="radius bound"
    )
    fit_opts.add_argument("--dimension", type=int, help="width of the embeddings")
    encoder_opts.add_argument(
        "--model", help="folder of an ONNX sentence model; default: hashed bigrams"
    )
    stream_opts.add_argument("--checkpoint", help="default: _checkpoint in the target")
    stream_opts.add_argument(
        "--interval", help="keep running with a batch this often, as in '1 minute'"
    )
    stream_opts.add_argument(
        "--batch-limit", type=int, help="most files or Kafka records per batch"
    )

    parser = ArgumentParser(prog="topictide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    publish = add_command("publish", _publish, path_opts, corpus_opts)
    publish.add_argument(
        "--origin", default="posts", help="a name that keeps the uuids apart"
    )
    publish.add_argument(
        "--length", type=int, default=MAX_MESSAGE_LENGTH, help="code points to keep"
    )
    publish.add_argument(
        "--trial-size", type=int, help="publish only the first few posts"
    )
    consume = add_command(
        "consume", _consume, path_opts, fit_opts, encoder_opts, stream_opts
    )
    consume.add_argument("--state", required=True, help="folder of the state tables")
    consume.add_argument(
        "--daily", action="store_true", help="one step per UTC day of arrival"
    )
    consume_by_key = add_command(
        "consume-by-key",
        _consume_by_key,
        path_opts,
        fit_opts,
        encoder_opts,
        stream_opts,
    )
    consume_by_key.add_argument("--keys", nargs="+", default=["channel"])
    tail = add_command("tail", _tail)
    tail.add_argument("source", help="the target of consume or consume-by-key")
    tail.add_argument("--keys", nargs="+", default=["channel"])
    tail.add_argument(
        "--updates", type=int, default=10, help="how many updates to look at"
    )
    tail.add_argument("--rows", type=int, default=100, help="most documents to show")
    add_command("announce", _announce, path_opts)
    republish = add_command("republish", _republish, path_opts)
    republish.add_argument(
        "--quarantine", required=True, help="table for what cannot be repaired"
    )
    expire = add_command("expire", _expire, path_opts)
    expire.add_argument(
        "--before", type=int, required=True, help="the lowest first_seq to keep"
    )
    add_command(
        "end-to-end", _end_to_end, path_opts, corpus_opts, fit_opts, encoder_opts
    )
    decode = add_command("decode", _decode, path_opts)
    decode.add_argument(
        "--strict", action="store_true", help="fail on an invalid message"
    )
    resume = add_command("resume", _resume, path_opts, fit_opts)
    resume.add_argument("--state", required=True, help="folder of the old state")
    add_command("reembed", _reembed, path_opts, fit_opts, encoder_opts)
    add_command("backfill", _backfill, path_opts, fit_opts)
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(NAMED_QUERIES), metavar="name", help="%(choices)s"
    )
    query.add_argument("source", help="the data folder")
    query.add_argument(
        "target", nargs="?", help="a table to write; default: show a few rows"
    )
    return parser
