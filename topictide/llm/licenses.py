"""Licence detection by hashing normalized text, using only Spark SQL functions.

Normalization follows the SPDX matching guidelines: case, punctuation, whitespace, list markers,
copyright lines and spelling variants are ignored, but any other change in wording prevents a match.
Digests are hash-joined against the catalogue's digests, so matching does not shuffle any text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from topictide.llm.columns import text_digest, text_or_empty, with_lookup
from topictide.llm.license_texts import iter_license_texts
from topictide.operators.groups import broadcast_if_small

# Maps spelling variants to their standard forms. Applied after spaces and hyphens are removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
# A wrapped line can also start with "copyright", so require a symbol, year or placeholder after it.
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+\d{4})[^\n]*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}$)?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-h])[.)][ \t]"
_IGNORED_PATTERN = rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None, text_col: str = "text"
) -> DataFrame:
    """Annotate each document with its matching licences from `catalogue` (license_id, text).

    `canonical_sha256` is the digest of the full normalized text, and `license_id` is the licence
    it matches, if any; ties resolve to the smallest id. `licenses` is the sorted list of licences
    that match the full text or any paragraph or line, which detects notices embedded in prose.

    Null, empty and wordless texts get the digest of the empty string and match nothing. Catalogue
    rows with a null id or no words are ignored. Duplicate rows get identical results.
    """
    if catalogue is None:
        catalogue = build_default_catalogue(documents.sparkSession)
    lookup_df = catalogue.select(
        "license_id", normalize_license_text(text_or_empty("text")).alias("lines")
    )
    lookup_df = lookup_df.filter(
        col("license_id").isNotNull() & col("lines").rlike(r"[^\n]")
    )
    lookup_df = lookup_df.select("license_id", _sha256(col("lines")).alias("sha256"))

    text = text_or_empty(text_col)
    texts = documents.select(
        text_digest(text).alias("key"), normalize_license_text(text).alias("lines")
    )
    segments = texts.select(
        "key", posexplode(_split_into_segments(col("lines"))).alias("place", "unit")
    )
    digests = segments.select(
        "key", (col("place") == 0).alias("entire"), _sha256(col("unit")).alias("sha256")
    )
    matches = digests.join(broadcast_if_small(lookup_df), "sha256", "left")
    is_full_text = col("entire")
    results = (
        matches.filter(is_full_text | col("license_id").isNotNull())
        .groupBy("key")
        .agg(
            F.min(when(is_full_text, col("sha256"))).alias("canonical_sha256"),
            F.min(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("licenses"),
        )
    )
    output_cols = results.columns[1:]
    return with_lookup(
        documents,
        text_digest(text),
        results,
        lambda result: {name: result[name] for name in output_cols},
    )


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build a (license_id, text) DataFrame of common open licences and their standard notices."""
    ids, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license_id": ids, "text": texts}))


def normalize_license_text(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and line feeds, with standard spellings."""
    lines = regexp_replace(lower(text), _IGNORED_PATTERN, "")
    lines = regexp_replace(lines, r"[^a-z\n&\p{L}\p{N}]++", "")
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        lines = replace(lines, lit(variant), lit(standard))
    return lines


def _split_into_segments(lines: Column) -> Column:
    """Return a deduplicated array of the full text followed by its paragraphs and lines."""
    return array_distinct(
        concat(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    )


def _sha256(lines: Column) -> Column:
    joined = replace(lines, lit("\n"))
    # This is the only two-word variant. It may have spanned a line break, so replace it again.
    return sha2(replace(joined, lit("copyrightowner"), lit("copyrightholder")), 256)
