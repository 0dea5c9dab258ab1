"""Data quality checks and size metrics for the message stream and saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    is_valid_utf8,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    when,
    xxhash64,
)

from topictide.functions.scalars import utc_day
from topictide.functions.vectors import summary_variance
from topictide.operators.groups import stack
from topictide.operators.messages import decode_messages
from topictide.operators.validity import filter_valid
from topictide.settings import DEFAULT_RULE, FitRule

# Rounding tolerance when comparing a stored summary's variance with the squared threshold.
_VARIANCE_TOLERANCE = 1e-6
# HyperLogLog sketches with 2^14 buckets have a standard error below 1%.
_SKETCH_BITS = 14

_REGISTRY_KEYS = ["feed", "cluster_id"]


def audit_payloads(messages: DataFrame) -> DataFrame:
    """Validate each payload against its text attribute and count the results per feed.

    Consumers read the text from the attribute only, never from the payload.
    """
    text = col("attributes")["text"]
    data = col("data")
    validation_result = (
        when(text.isNull(), "no_text")
        .when(data.isNull(), "no_data")
        .when(data == text.cast("binary"), "equal")
        .when(~is_valid_utf8(data.cast("string")), "not_utf8")
        .otherwise("different")
    )
    return messages.groupBy("feed", validation_result.alias("verdict")).agg(
        count("*").alias("n_deliveries"),
        count_distinct("message_id").alias("n_messages"),
        F.min("seq").alias("first_seq"),
    )


def estimate_state_growth(messages: DataFrame) -> DataFrame:
    """Estimate daily (UTC) and cumulative distinct document counts per feed using HyperLogLog."""
    # Hash first so that an empty uuid is counted, since the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("uuid"), _SKETCH_BITS)
    daily = (
        filter_valid(decode_messages(messages))
        .groupBy("feed", utc_day(col("received_at")).alias("day"))
        .agg(count("*").alias("n_deliveries"), sketch.alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("feed").orderBy("day")
    )
    return daily.select(
        "feed",
        "day",
        "n_deliveries",
        hll_sketch_estimate("sketch").alias("documents_today"),
        hll_sketch_estimate(cumulative_sketch).alias("documents_so_far"),
    )


def audit_saved_state(
    documents: DataFrame,
    summaries: DataFrame,
    registry: DataFrame,
    rule: FitRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one (feed, problem, subject) row per inconsistency, or no rows if the state is valid.

    - `unknown_cluster`: a document's cluster id has no registry entry.
    - `not_listed`: a document is missing from its cluster's registry entry.
    - `unknown_member`: a registry entry references a missing document.
    - `equal_sets`: a registry entry has the same members as an earlier entry.
    - `too_wide`: a summary's radius exceeds the threshold.
    - `no_model`: a feed has documents but no summaries.
    """
    members = registry.select(*_REGISTRY_KEYS, explode("members").alias("uuid"))
    unlisted_documents = (
        documents.filter(col("cluster_id").isNotNull())
        .join(members, [*_REGISTRY_KEYS, "uuid"], "left_anti")
        .join(
            registry.select(*_REGISTRY_KEYS, lit("not_listed").alias("problem")),
            _REGISTRY_KEYS,
            "left",
        )
        .fillna({"problem": "unknown_cluster"})
        .select("feed", "problem", col("uuid").alias("subject"))
    )
    orphaned_members = members.join(
        documents.select("feed", "uuid"), ["feed", "uuid"], "left_anti"
    )
    set_hashes = registry.select(
        *_REGISTRY_KEYS, "stored_order", sha2(to_json("members"), 256).alias("set")
    )
    first_entries = set_hashes.groupBy("feed", "set").agg(
        F.min("stored_order").alias("stored_order")
    )
    exceeds_threshold = summary_variance() > rule.threshold**2 + _VARIANCE_TOLERANCE
    feeds = [df.select("feed").distinct() for df in (documents, summaries)]
    checks = [
        (
            "unknown_member",
            "cluster_id",
            orphaned_members.select(*_REGISTRY_KEYS).distinct(),
        ),
        (
            "equal_sets",
            "cluster_id",
            set_hashes.join(first_entries, ["feed", "stored_order"], "left_anti"),
        ),
        ("too_wide", "cf_id", summaries.filter(exceeds_threshold)),
        ("no_model", "feed", feeds[0].join(feeds[1], "feed", "left_anti")),
    ]
    report = unlisted_documents
    for problem, subject_col, violations in checks:
        report = report.union(
            violations.select("feed", lit(problem), col(subject_col).cast("string"))
        )
    return report


def state_footprint(
    documents: DataFrame, summaries: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return state size metrics per feed, including registry entries no document references."""
    referenced_clusters = documents.groupBy(*_REGISTRY_KEYS).agg(
        lit(True).alias("live")
    )
    is_unreferenced = col("live").isNull()
    metric_dfs = [
        documents.select(
            "feed",
            lit(1).alias("n_documents"),
            col("cluster_id").isNull().cast("int").alias("n_unassigned"),
            octet_length("text").alias("text_bytes"),
        ),
        summaries.select(
            "feed", lit(1).alias("n_summaries"), col("n").alias("n_fitted")
        ),
        registry.select(*_REGISTRY_KEYS, size("members").alias("n_listed"))
        .join(referenced_clusters, _REGISTRY_KEYS, "left")
        .select(
            "feed",
            lit(1).alias("n_entries"),
            is_unreferenced.cast("int").alias("n_dead"),
            "n_listed",
            when(is_unreferenced, col("n_listed")).alias("n_listed_dead"),
        ),
    ]
    metrics = stack(*metric_dfs)
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in metrics.columns[1:]]
    return metrics.groupBy("feed").agg(*totals)
