"""Edge-case tests for operators, using small synthetic DataFrames."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, explode, expr, lit, when

from tests.support.brute_force import (
    SerialModel,
    extract_authored_text,
    connected_components,
)
from tests.support.compare import assert_same_rows, collect_rows
from topictide.analytics.themes import macro_topics, reseed_themes
from topictide.functions.text import strip_boilerplate
from topictide.kernels.geometry import normalize_rows
from topictide.operators import fitting, history, ordered, tracking
from topictide.operators.approximate import find_approximate_neighbours
from topictide.operators.components import with_component
from topictide.operators.documents import upsert_documents
from topictide.operators.global_fit import FitLayout, fit_global
from topictide.operators.groups import apply_to_groups
from topictide.operators.nearest import (
    NeighbourSearch,
    SearchOptions,
    compute_centroids,
)
from topictide.operators.registry import Registry
from topictide.operators.regrouping import PLACEMENT_SCHEMA, regroup_documents
from topictide.plans.inputs import read_valid_arrivals
from topictide.session import stage
from topictide.settings import FitRule
from topictide.sources.commits import create_empty_table
from topictide.sources.state import FEED, read_state
from topictide.sources.tables import read_table


def planted(count, topics, dimension=16, noise=0.1):
    """Generate unit vectors around random centres, with vector i in topic `i % topics`."""
    rng = np.random.default_rng(0)
    centres = normalize_rows(rng.normal(size=(topics, dimension)))[
        np.arange(count) % topics
    ]
    return normalize_rows(centres + noise * rng.normal(size=centres.shape))


def create_arrivals_df(spark, vectors):
    return spark.createDataFrame(
        enumerate(vectors.tolist()), "seq bigint, vector array<double>"
    )


def test_strip_boilerplate_matches_reference_on_random_posts(spark):
    rng = random.Random(0)
    tokens = [
        *"\n\n\n\r \t\x1c\x85\xa0\u2028\u200b-->|ab",
        "\n\n",
        "wrote:",
        "In article",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(16))) for _ in range(4000)]
    texts += [f"H\n\n{text}" for text in texts]
    texts += [
        f"H\n\na{filler * 100_000}b" for filler in (" ", "\n", "-", "\n-x", "😀\nx")
    ]
    posts = spark.createDataFrame([(text,) for text in texts], "text string")
    cleaned = posts.select(strip_boilerplate(col("text"))).collect()
    assert [row[0] for row in cleaned] == [
        extract_authored_text(text) for text in texts
    ]


def test_ordered_operators_split_large_null_key(spark, limits):
    limits(taskRows=20)
    sizes = {None: 200, "also large": 21, "small": 20}
    expected = [
        {"key": key, "at": 3 * i, "number": i + 1}
        | {"previous": {"at": 3 * i - 3} if i else None}
        | {"next": 3 * i + 3 if i + 1 < size else None}
        for key, size in sizes.items()
        for i in range(size)
    ]
    df = spark.createDataFrame(expected[::-1], "key string, at bigint")
    results = [
        ordered.number_rows(df, ["key"], ["at"], "number"),
        ordered.with_previous(df, ["key"], "at"),
        ordered.with_next(df, ["key"], "at", "next"),
    ]
    for result in results:
        expected_rows = [
            {name: row[name] for name in result.columns} for row in expected
        ]
        assert_same_rows(collect_rows(result), expected_rows)


def test_groups_are_complete_and_sorted_across_arrow_batches(spark):
    id_col = col("id")
    df = spark.range(30_000).select(
        when(id_col % 2 == 0, id_col % 500).alias("key"),
        (id_col < 9).alias("early"),
        "id",
    )

    def summarize_group(group):
        return {"n": [len(group)], "first": group["id"][:1]}

    keys = ["key", "early"]
    actual = apply_to_groups(
        df, keys, summarize_group, "n bigint, first bigint", [desc("id")]
    )
    expected = df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.max("id").alias("first")
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize("task_rows", [8, 1000])
def test_chunked_history_matches_single_pass(
    spark, invented, limits, monkeypatch, task_rows
):
    labels = read_table(spark, invented.path, "label_history")
    labels = labels.withColumnRenamed("model_label", "label")
    expected = collect_rows(history.track_history(labels, FEED))
    limits(taskRows=task_rows)
    monkeypatch.setattr(history, "STEPS_AT_ONCE", 3)
    assert_same_rows(collect_rows(history.track_history(labels, FEED)), expected)


def test_sliced_fit_is_exact_when_shortlists_are_exhausted(spark, limits, monkeypatch):
    limits(taskRows=16)
    monkeypatch.setattr(fitting, "_SHORTLIST", 2)
    vectors = planted(44, topics=44, dimension=4)
    rows = [{"seq": seq, "vector": vector} for seq, vector in enumerate(vectors)]
    serial = SerialModel(
        SerialModel(threshold=0.01).fit(rows[:20]).summaries, 0.45
    ).fit(rows[20:])

    arrivals = create_arrivals_df(spark, vectors).withColumn("key", lit("large"))
    prior = fitting.to_singleton_summaries(arrivals.filter("seq < 20"), "key")
    model = fitting.fit_clusters(
        arrivals.filter("seq >= 20"), ["key"], FitRule(0.45), prior
    )
    expected = [
        {**row, "linear_sum": row["linear_sum"].tolist()} for row in serial.summaries
    ]
    assert_same_rows(collect_rows(model.drop("key")), expected)


def test_global_fit_recovers_topics_regardless_of_partitioning(spark):
    layout = FitLayout(block_rows=50, levels=4)
    summaries = fitting.to_singleton_summaries(
        create_arrivals_df(spark, planted(600, topics=12, noise=0.02))
    )
    for partitioned in (summaries.coalesce(1), summaries.repartition(7)):
        members = fit_global(partitioned, FitRule(0.12), layout=layout).membership()
        assert dict(members.collect()) == {seq: seq % 12 for seq in range(600)}


def test_global_fit_is_unchanged_under_tight_limits(spark, limits):
    summaries = stage(
        fitting.to_singleton_summaries(
            create_arrivals_df(spark, planted(600, topics=40, noise=0.2))
        )
    )
    expected = collect_rows(fit_global(summaries).membership("n"))
    limits(taskRows=8, broadcastBytes=0)
    assert_same_rows(collect_rows(fit_global(summaries).membership("n")), expected)


def test_global_fit_distributes_duplicate_vectors_across_blocks(spark):
    duplicates = fitting.to_singleton_summaries(
        create_arrivals_df(spark, planted(3000, topics=1, noise=0))
    )
    fit = fit_global(duplicates, layout=FitLayout(block_rows=100))
    assert [row.n for row in fit.model.collect()] == [3000]
    assert fit.levels[0].agg(F.max(F.size("parts"))).first()[0] < 150


def test_global_fit_skips_single_task_level_when_nothing_merges(spark):
    summaries = fitting.to_singleton_summaries(
        create_arrivals_df(spark, planted(400, topics=400))
    )
    fit = fit_global(summaries, FitRule(0.01), layout=FitLayout(block_rows=50))
    assert (len(fit.levels), fit.model.count()) == (2, 400)
    assert fit_global(summaries.limit(0)).model.count() == 0


def test_regrouping_after_centroid_updates_matches_full_search(spark):
    rng = np.random.default_rng(1)
    vectors = planted(300, topics=20, dimension=3, noise=0.3)
    centroids = vectors[:25].copy()
    placements = create_empty_table(spark, PLACEMENT_SCHEMA)
    arrivals = stage(
        create_arrivals_df(spark, vectors).withColumn("uuid", expr("string(seq % 250)"))
    )
    for step in range(3):
        moved = rng.random(len(centroids)) < (0.3 if step else 1)
        centroids[moved] += rng.normal(0, 0.2, centroids[moved].shape)
        # Make two centroids identical to force distance ties for their documents.
        centroids[step], moved[step] = centroids[20 - step], True
        rows = zip(
            range(len(centroids)),
            [1] * len(centroids),
            centroids.tolist(),
            moved.tolist(),
        )
        model = spark.createDataFrame(rows, ["cf_id", "n", "linear_sum", "moved"])
        received = arrivals.filter(col("seq") < 100 * (step + 1))
        received = received.withColumn("is_new", col("seq") >= 100 * step)
        placements = stage(
            regroup_documents(received, placements, stage(model), tie=1e-9)
        )
        nearest = np.linalg.norm(
            vectors[: 100 * (step + 1), None] - centroids, axis=2
        ).argmin(axis=1)
        expected = {str(seq % 250): label for seq, label in enumerate(nearest.tolist())}
        assert sorted(placements.select("uuid", "label").collect()) == sorted(
            expected.items()
        )


def test_empty_theme_is_reseeded_even_if_reseeding_empties_another(spark):
    rows = [(1, 0, 1, 0.5), (2, 1, 2, 0.1), (3, 1, 2, 0.3), (4, 2, 2, 0.9)]
    assigned = spark.createDataFrame(
        rows, "summary long, was long, cf_id long, distance double"
    )
    reseeded = reseed_themes(assigned).select("summary", "cf_id")
    assert dict(reseeded.collect()) == {1: 0, 2: 2, 3: 1, 4: 2}


def test_macro_topics_raises_when_not_converged(spark, invented):
    with pytest.raises(RuntimeError, match="not settled"):
        macro_topics(read_table(spark, invented.path, "saved_features"), most_passes=0)


def test_prior_summaries_grow_but_never_merge(spark):
    summaries = fitting.to_singleton_summaries(
        create_arrivals_df(spark, planted(10, topics=1))
    )
    model = fit_global(
        summaries.filter("cf_id >= 2"), prior=summaries.filter("cf_id < 2")
    ).model
    sizes = dict(model.select("cf_id", "n").collect())
    assert sizes.keys() == {0, 1} and sum(sizes.values()) == 10


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_approximate_search_returns_k_neighbours_with_high_recall(
    spark, limits, broadcast_bytes
):
    limits(broadcastBytes=broadcast_bytes)
    points = create_arrivals_df(spark, planted(900, topics=30))
    model = fitting.to_singleton_summaries(points)

    def collect_pairs(df):
        return set(df.select("seq", explode("neighbours.cf_id")).collect())

    exact = collect_pairs(
        NeighbourSearch(compute_centroids(model), wanted=SearchOptions(5)).find(
            points, ["seq"]
        )
    )
    approximate = collect_pairs(
        find_approximate_neighbours(points, model, ["seq"], SearchOptions(5))
    )
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.95 * len(
        exact
    )

    # Only three summaries have `side` set to true, and they are mostly in unprobed cells.
    points_with_side = points.withColumn("side", col("seq") < 3)
    options = SearchOptions(3, apart="side")
    model = fitting.to_singleton_summaries(points_with_side, "side")
    cross_side_neighbours = find_approximate_neighbours(
        points_with_side, model, ["seq"], options
    )
    assert len(collect_pairs(cross_side_neighbours)) == 3 * 900


def test_connected_components_of_path_and_star_graphs(spark, limits):
    limits(taskRows=10)
    chain = random.Random(0).sample(range(120), 120)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(150, 299))]
    edges_df = spark.createDataFrame(edges, "node bigint, other bigint").withColumn(
        "key", lit(0)
    )
    nodes_df = spark.range(300).withColumn("key", lit(0))
    actual = with_component(nodes_df, edges_df, ["key"], "id", "root").select(
        "id", "root"
    )
    assert dict(actual.collect()) == connected_components(range(300), edges)


# Each case is (registry member sets in stored order, current clusters, expected registry). A digit
# is the index of the registry entry whose id the set has, and "+" marks a new id.
MATCH_CASES = {
    "first subset, not the largest": ("a bc", "abc", "1:bc 0:abc"),
    "equal set before an earlier subset": ("a abd", "abd", "0:a 1:abd"),
    "both parts of a split are new": ("ab", "a b", "0:ab +:a +:b"),
    "an exact revival keeps its place": ("ab a bc", "ab cd", "0:ab 1:a 2:bc +:cd"),
    "the earlier of two equal sets": ("ab ab", "ab", "0:ab 1:ab"),
}


def test_cluster_inherits_id_from_matching_registry_entry(spark):
    registry_rows = [
        (case, str(order), order, 1, list(members))
        for case, (member_sets, _, _) in MATCH_CASES.items()
        for order, members in enumerate(member_sets.split())
    ]
    labels = [
        (case, uuid, ord(uuid), -label, None)
        for case, (_, clusters, _) in MATCH_CASES.items()
        for label, members in enumerate(clusters.split())
        for uuid in members
    ]
    columns = ["feed", "cluster_id", "stored_order", "updates", "members"]
    registry_df = spark.createDataFrame(registry_rows, columns)
    schema = "feed string, uuid string, first_seq long, label long, previous_id string"
    step = tracking.track_step(
        spark.createDataFrame(labels, schema),
        Registry.from_lists(registry_df, FEED),
        new_id=lambda *parts: concat(lit("+"), parts[-1]),
    )
    actual = {case: [] for case in MATCH_CASES}
    for entry in step.merged_registry().to_lists().orderBy("stored_order").collect():
        actual[entry.feed].append(f"{entry.cluster_id[0]}:{''.join(entry.members)}")
    assert actual == {
        case: expected.split() for case, (_, _, expected) in MATCH_CASES.items()
    }


def test_track_step_is_idempotent(spark, invented):
    state = read_state(spark, invented.path)
    labels = read_table(spark, invented.path, "model_labels")
    labels = labels.withColumnRenamed("model_label", "label")

    def track(previous, registry):
        return tracking.track_step(
            tracking.with_previous_ids(labels, previous, FEED), registry
        )

    first = track(state.documents, state.registry)
    saved = first.merged_registry().to_lists()
    second = track(first.assignments(), Registry.from_lists(saved, FEED))
    assert second.announced().isEmpty()
    assert_same_rows(
        collect_rows(second.merged_registry().to_lists()), collect_rows(saved)
    )


def test_upsert_documents_is_idempotent(spark, invented):
    arrivals = read_valid_arrivals(spark, invented.path)
    saved = read_table(spark, invented.path, "saved_docs")
    upserted = upsert_documents(saved, arrivals, FEED).drop("outcome")
    assert_same_rows(
        collect_rows(upsert_documents(upserted, arrivals, FEED).drop("outcome")),
        collect_rows(upserted),
    )
