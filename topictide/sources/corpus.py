"""Lossless reading and writing of labelled text corpora."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from topictide.sources.tables import SCHEMAS

MALFORMED_RECORD_COLUMN = "malformed_record"

# Quotes are escaped by doubling, per RFC 4180, with no other escape character. An explicit line
# separator stops the parser from normalizing carriage returns inside text fields.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CorpusLayout:
    """Source schema and column mapping for a corpus.

    `post_id` names a unique integer column that orders the corpus. Set `category` or `split_name`
    to None if the corpus has no such column.
    """

    schema: str = SCHEMAS["posts"]
    post_id: str = "post_id"
    category: str | None = "category"
    split_name: str | None = "split_name"
    text: str = "text"


POSTS_LAYOUT = CorpusLayout()


def load_corpus(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    layout: CorpusLayout = POSTS_LAYOUT,
    *,
    strict: bool = True,
    **options: str,
) -> DataFrame:
    """Read a corpus as (post_id, category, split_name, text).

    Args:
        spark: The Spark session.
        path: The input file or directory.
        file_format: `json` for JSON Lines, `csv` with a header, or any other Spark format.
        layout: The source schema and column mapping.
        strict: If True, fail on a malformed record. Otherwise keep it as a row with its raw text
            in an extra `malformed_record` column. Malformed records are never dropped.
        **options: Additional Spark reader options, such as a custom `sep` or `lineSep`.
    """
    schema = StructType.fromDDL(layout.schema)
    reader = spark.read.format(file_format).option(
        "mode", "FAILFAST" if strict else "PERMISSIVE"
    )
    if file_format == "csv":
        # Use a null sentinel that matches no text, so only unquoted empty fields are read as null.
        reader = reader.options(
            **_CSV_DIALECT,
            multiLine=True,
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
        )
    if not strict:
        schema.add(MALFORMED_RECORD_COLUMN, "string")
        reader = reader.option("columnNameOfCorruptRecord", MALFORMED_RECORD_COLUMN)

    column_map = {
        "category": layout.category,
        "split_name": layout.split_name,
        "text": layout.text,
    }
    return (
        reader.options(**options)
        .schema(schema)
        .load(path)
        .select(
            col(layout.post_id).cast("bigint").alias("post_id"),
            *[
                (col(source_col) if source_col else lit(None))
                .cast("string")
                .alias(target_col)
                for target_col, source_col in column_map.items()
            ],
            *([] if strict else [MALFORMED_RECORD_COLUMN]),
        )
    )


def save_corpus(corpus: DataFrame, path: str, file_format: str) -> None:
    """Write a corpus to a new directory, using the dialect that `load_corpus` expects."""
    options = _CSV_DIALECT if file_format == "csv" else {}
    corpus.write.format(file_format).options(**options).save(path)
