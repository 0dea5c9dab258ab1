"""Report queries that apply each corpus operator to a full table in a data folder."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from topictide.llm import bpe
from topictide.llm.chats import format_chats
from topictide.llm.decontamination import find_contamination
from topictide.llm.embedding_dedup import dedup_embeddings
from topictide.llm.language import fit_language_model, identify_language
from topictide.llm.licenses import scan_licenses
from topictide.llm.lines import dedup_lines
from topictide.llm.ngram_join import PartEnum, jaccard_components
from topictide.llm.substrings import remove_repeated_passages
from topictide.llm.tasks import WorkerSingleton, make_batch_udf
from topictide.llm.toxicity import fit_toxicity_model, score_toxicity
from topictide.sources.tables import get_table_path


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data folder."""
    return spark.read.parquet(get_table_path(folder, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `num_folds` is `fold`; null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decoder = WorkerSingleton(spark, bpe.Decoder, bpe.read_tokenizer())

    def summarize_tokens(token_lists: pa.ListArray) -> list[tuple[int, str, str]]:
        token_arrays = (ids.values.to_numpy().astype("<u4") for ids in token_lists)
        return [
            (len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
            for ids, text in zip(token_arrays, decoder.get().decode(token_lists))
        ]

    # Nested UDFs encode and decode in one Python worker, so the token ids never reach the JVM.
    schema = "struct<n_tokens:bigint, ids_sha256:string, decoded_sha256:string>"
    report_col = make_batch_udf(spark, summarize_tokens, schema)(bpe.token_ids(spark))
    reports = read(spark, folder, "documents").select(
        "doc_id", report_col.alias("report")
    )
    return reports.select("doc_id", "report.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's full-text license match, if any, and embedded licenses or notices."""
    scanned = scan_licenses(read(spark, folder, "documents"))
    return scanned.select(
        "doc_id",
        "canonical_sha256",
        "license_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(documents, read(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of longer conversations."""
    return format_chats(read(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a 90% Jaccard similarity threshold on three-word shingles."""
    components = jaccard_components(
        read(spark, folder, "documents"), PartEnum(size=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed as repeated 35-grams and hash the remaining text."""
    deduplicated = remove_repeated_passages(read(spark, folder, "documents"), window=35)
    kept_digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and report the number removed per document."""
    return dedup_lines(read(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        size("removed_lines").cast("long").alias("n_removed"),
        col("kept_text").alias("text"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's match count and component within its label at 0.98 cosine similarity."""
    components = dedup_embeddings(read(spark, folder, "embeddings"), threshold=0.98)
    return components.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% `held_out` fold."""
    documents = read(spark, folder, "documents")
    held_out = in_fold(0, 5)
    labels = read(spark, folder, "labels")
    model = fit_toxicity_model(documents.filter(~held_out), labels.filter(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` fold."""
    documents = read(spark, folder, "documents")
    held_out = in_fold(2, 4)
    return identify_language(
        documents, fit_language_model(documents.filter(~held_out))
    ).select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )
