"""Regression tests for the physical plan properties that queries need in order to scale."""

import pytest

from topictide.plans import feed, identity, insight, intake, modelling, producer


@pytest.fixture
def plan_of(spark, invented, capsys):
    def explain(query):
        query(spark, invented.path).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_category_filters_are_pushed_down(plan_of):
    plan = plan_of(producer.select_categories)
    assert "In(category" in plan and "EqualTo(split_name,train)" in plan


def test_take_documents_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(producer.take_documents)


@pytest.mark.parametrize(
    "query",
    [producer.strip_boilerplate, intake.normalize_embeddings, feed.format_updates],
)
def test_row_level_transforms_avoid_python_udfs_and_shuffles(plan_of, query):
    plan = plan_of(query)
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("query", [intake.embed_text, modelling.assign_clusters])
def test_inference_and_search_use_one_arrow_pass_without_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_model_over_broadcast_limit_is_shuffled_in_tiles(plan_of, limits):
    limits(broadcastBytes=256)
    plan = plan_of(modelling.assign_clusters)
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query", [feed.trending_clusters, feed.daily_cluster_census])
def test_member_counts_prune_nested_text_column(plan_of, query):
    assert "documents:array<struct<uuid:string>>" in plan_of(query)


@pytest.mark.parametrize("query", [insight.cluster_exemplars, feed.trending_clusters])
def test_top_k_limit_is_applied_before_shuffle(plan_of, query):
    assert plan_of(query).count(") WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "query",
    [
        identity.match_previous_clusters,
        identity.step_agreement,
        insight.cluster_silhouette,
        feed.cluster_revivals,
    ],
)
def test_pairwise_queries_avoid_cross_joins_and_single_partition(plan_of, query):
    plan = plan_of(query)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )
