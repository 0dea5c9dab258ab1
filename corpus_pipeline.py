"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Run it as `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`, where DATA_DIR holds the tables
`documents` and `benchmark`. Every stage but the last returns the columns that it was given.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from topictide.llm import bpe
from topictide.llm.decontamination import find_contamination
from topictide.llm.language import UNDETERMINED, fit_language_model, identify_language
from topictide.llm.lines import dedup_lines
from topictide.llm.ngram_join import PartEnum, drop_near_duplicates
from topictide.llm.queries import read
from topictide.llm.shuffles import freeing_shuffles
from topictide.session import (
    build_session,
    releasing_stages,
    new_scratch_path,
    write_table,
)

# Texts scoring below this threshold match none of the corpus languages.
MIN_LANGUAGE_SCORE = 0.2


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the corpus's labelled languages.

    If the corpus has no labels to train on, only drop documents that contain no letters.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_match = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return (
        identify_language(_nest_documents(docs), model)
        .filter(is_match)
        .select("document.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line of each near-duplicate group and drop documents left blank."""
    deduped_df = dedup_lines(_nest_documents(docs)).filter(
        col("kept_text").rlike(r"\S")
    )
    document = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("kept_text").cast("long"))
    return deduped_df.select(document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component at 80% Jaccard similarity of 5-word shingles."""
    return drop_near_duplicates(docs, PartEnum(size=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark 13-grams."""
    flagged_df = find_contamination(
        _nest_documents(docs), read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's `token_ids` and `n_tokens`."""
    return bpe.encode(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", filter_language),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to shared scratch storage."""
    docs = read(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        with releasing_stages(), freeing_shuffles(spark):
            docs = write_table(
                apply_stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs


def _nest_documents(docs: DataFrame) -> DataFrame:
    """Select id, text and the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
