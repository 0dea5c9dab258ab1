"""Tests that named queries return the same rows as their reference SQL."""

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from topictide.plans import (
    feed,
    feed_sql,
    identity,
    identity_sql,
    insight,
    insight_sql,
    intake,
    intake_sql,
    modelling,
    modelling_sql,
    producer,
    producer_sql,
)

FIXED_PLAN_QUERIES = {
    producer.select_categories: producer_sql.SELECTED_POSTS,
    producer.take_documents: producer_sql.FIRST_POSTS,
    producer.truncate_text: producer_sql.TRUNCATED_TEXTS,
    producer.flatten_newlines: producer_sql.FLATTENED_TEXTS,
    producer.encode_messages: producer_sql.SAVED_DOCUMENT_MESSAGES,
    producer.write_messages: producer_sql.SAVED_DOCUMENT_MESSAGES,
    intake.read_messages: intake_sql.LANDED_MESSAGES,
    intake.decode_messages: intake_sql.DECODED_MESSAGES,
    intake.drop_redeliveries: intake_sql.FIRST_DELIVERIES,
    intake.audit_payloads: intake_sql.PAYLOAD_VALIDATION_RESULTS,
    intake.feed_throughput: intake_sql.HOURLY_THROUGHPUT,
    intake.normalize_embeddings: intake_sql.NORMALIZED_EMBEDDINGS,
    intake.upsert_documents: intake_sql.UPSERTED_DOCUMENTS,
    identity.cluster_members: identity_sql.CURRENT_CLUSTERS,
    identity.match_previous_clusters: identity_sql.MATCHED_CLUSTERS,
    identity.changed_clusters: identity_sql.CHANGED_CLUSTERS,
    identity.count_updates: identity_sql.ADVANCED_COUNTERS,
    identity.collect_cluster_documents: identity_sql.UPDATE_RECORDS,
    identity.audit_saved_state: identity_sql.STATE_PROBLEMS,
    identity.state_footprint: identity_sql.STATE_SIZES,
    feed.format_updates: feed_sql.FORMATTED_UPDATES,
    feed.write_updates: feed_sql.DELIVERED_UPDATES,
    feed.current_membership: feed_sql.CURRENT_MEMBERSHIP,
    feed.cluster_bursts: feed_sql.BURSTS,
    feed.trending_clusters: feed_sql.TRENDING,
    feed.daily_cluster_census: feed_sql.DAILY_CENSUS,
    insight.cluster_exemplars: insight_sql.EXEMPLARS,
    insight.cluster_keywords: insight_sql.KEYWORDS,
    insight.cluster_label_quality: insight_sql.LABEL_QUALITY,
}

SIZE_DEPENDENT_QUERIES = {
    modelling.assign_clusters: modelling_sql.NEAREST_SUMMARIES,
    modelling.novel_arrivals: modelling_sql.NOVEL_ARRIVALS,
    modelling.prune_empty_summaries: modelling_sql.SUMMARY_MEMBER_COUNTS,
    feed.cluster_lifecycle: feed_sql.LIFECYCLES,
    feed.cluster_revivals: feed_sql.REVIVALS,
    feed.update_deltas: feed_sql.DELTAS,
    feed.rebuild_registry: feed_sql.REBUILT_REGISTRY,
    feed.audit_update_log: feed_sql.LOG_PROBLEMS,
    feed.membership_intervals: feed_sql.MEMBERSHIP_INTERVALS,
    feed.cluster_lineage: feed_sql.LINEAGE,
    feed.cluster_families: feed_sql.FAMILIES,
}


@pytest.mark.parametrize("query", FIXED_PLAN_QUERIES)
def test_fixed_plan_query_matches_sql(spark, data, query):
    assert_same_rows(
        collect_rows(query(spark, data.path)), data.sql(FIXED_PLAN_QUERIES[query])
    )


@pytest.mark.also_split
@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_size_dependent_query_matches_sql(spark, data, query):
    assert_same_rows(
        collect_rows(query(spark, data.path)), data.sql(SIZE_DEPENDENT_QUERIES[query])
    )
