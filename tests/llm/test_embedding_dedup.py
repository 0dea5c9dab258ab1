"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_preserves_other_columns,
    assert_rows_equal,
    collect_by_id,
    brute_force_components,
    table,
)
from topictide.llm.embedding_dedup import CellIndex, dedup_embeddings


def vectors(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    return table(spark, rows, **types)


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(rng, unit_vecs, cosines):
    orthogonal = rng.normal(size=unit_vecs.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * unit_vecs).sum(axis=1, keepdims=True) * unit_vecs
    )
    return cosines * unit_vecs + np.sqrt(1 - cosines**2) * orthogonal


def assert_all_links_found(actual, matrix, threshold=0.98):
    unit_vecs = unit(matrix.astype(np.float32).astype(float))
    neighbours = [
        np.flatnonzero(unit_vecs @ vector >= threshold) for vector in unit_vecs
    ]
    actual = collect_by_id(actual.drop("embedding"), "vec_id")
    assert (
        sum(actual[i]["n_links"] != len(ids) - 1 for i, ids in enumerate(neighbours))
        == 0
    )
    components, previous = np.arange(len(unit_vecs)), None
    while not np.array_equal(components, previous):
        components, previous = (
            np.array([components[ids].min() for ids in neighbours]),
            components,
        )
    assert [
        actual[i]["component_id"] for i in range(len(unit_vecs))
    ] == components.tolist()


@pytest.mark.parametrize("block_rows", [4096, 10])
def test_links_are_counted_once_regardless_of_block_size(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 32))[[0] * 100 + [1] * 20 + list(range(150))]
    matrix = (centroids + rng.normal(0, 0.13, centroids.shape)).astype(np.float32)
    matrix = np.concatenate([matrix, matrix[:30]]).astype(float)
    labels = np.arange(len(matrix)) % 2
    adjacency = (unit(matrix) @ unit(matrix).T >= 0.98) & (labels[:, None] == labels)
    components = brute_force_components(len(matrix), adjacency.item)
    expected = [
        (i, adjacency[i].sum().item() - 1, root, i == root)
        for i, root in enumerate(components)
    ]
    df = vectors(spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    result_df = dedup_embeddings(
        df, index=CellIndex(most_cells=5, block_rows=block_rows)
    )
    assert_rows_equal(result_df.drop("embedding", "label"), expected)


def test_high_recall_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(3000, 64))
    orthogonal = unit(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.where(np.arange(3000) < 2000, 0.9801, 0.9799)[:, None]
    matrix = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    df = vectors(spark, [(i, vector, None) for i, vector in enumerate(matrix.tolist())])
    result_df = dedup_embeddings(df, index=CellIndex(sample_rows=1000), label_col=None)
    actual = collect_by_id(result_df, "vec_id")
    assert sum(actual[i]["n_links"] for i in range(2000)) >= 0.99 * 2000
    assert not any(actual[i]["n_links"] for i in range(2000, 3000))


def test_skewed_input_with_large_near_duplicate_cluster(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(9000, 16))
    # Most near-duplicates form a clique; the noisier ones link to only part of it.
    noise_scale = rng.choice([0.01, 0.04], (3000, 1), p=[0.9, 0.1])
    matrix[::3] = unit(matrix[:1]) + noise_scale * rng.normal(size=(3000, 16))
    matrix = np.concatenate([matrix, matrix[:30]]).astype(np.float32).astype(float)
    near_duplicates = unit(matrix[::3])
    expected = (near_duplicates @ near_duplicates.T >= 0.98).sum(axis=1) - 1
    df = vectors(spark, [(i, vector, 1) for i, vector in enumerate(matrix.tolist())])
    actual = collect_by_id(dedup_embeddings(df).drop("embedding"), "vec_id")
    actual = [actual[i] for i in range(0, len(matrix), 3)]
    assert [row["n_links"] for row in actual] == expected.tolist()
    assert len({row["component_id"] for row in actual if row["n_links"] > 1000}) == 1


def test_finds_all_links_in_star_shaped_cluster(spark):
    rng = np.random.default_rng(4)
    matrix = unit(rng.normal(size=(9000, 64)))
    matrix[1:3000] = rotate_vectors(
        rng, matrix[[0] * 2999], rng.uniform(0.982, 0.985, (2999, 1))
    )
    df = vectors(spark, [(i, vector, 1) for i, vector in enumerate(matrix.tolist())])
    assert_all_links_found(dedup_embeddings(df), matrix)


@pytest.mark.parametrize(("threshold", "block_rows"), [(0.98, 4096), (0.9, 100)])
def test_finds_all_links_across_cell_boundaries(spark, threshold, block_rows):
    matrix = np.random.default_rng(5).normal(size=(3000, 6))
    df = vectors(spark, [(i, vector, 1) for i, vector in enumerate(matrix.tolist())])
    result_df = dedup_embeddings(df, threshold, CellIndex(block_rows=block_rows))
    assert_all_links_found(result_df, matrix, threshold)


@pytest.mark.parametrize("width", [3, 256])
def test_finds_all_links_for_minority_embedding_dimension(spark, width):
    rng = np.random.default_rng(6)
    base = unit(rng.normal(size=(700, width)))
    matrix = np.concatenate([base, rotate_vectors(rng, base, 0.9801)])
    embeddings = matrix.tolist() + rng.normal(size=(2000, 4)).tolist()
    df = vectors(spark, [(i, vector, 1) for i, vector in enumerate(embeddings)])
    assert_all_links_found(dedup_embeddings(df), matrix)


def test_nulls_duplicates_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(i, vector, 1, 0, i, True) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        *[(20, [1.0, 1.0], 1, 4, 20, True)] * 2,
        (21, [3e38, 3e38], 1, 4, 20, False),
        (22, [1e-40, 1e-40], 1, 4, 20, False),
        (None, [1.0, 1.1], 1, 4, 20, False),
        (23, [1.0, 1.0, 0.0], 1, 0, 23, True),
        (24, [1.0, 1.0], 2, 0, 24, True),
        (25, [1.0, 1.0], None, 0, 25, True),
        (26, [1.0, 1.0], None, 0, 26, True),
        (27, [-1.0, -1.0], 1, 0, 27, True),
        (28, [1.0] * 5000, 1, 1, 28, True),
        (29, [2.0] * 5000, 1, 1, 28, False),
    ]
    result_df = dedup_embeddings(vectors(spark, [row[:3] for row in rows]))
    assert_rows_equal(
        result_df.drop("embedding", "label"), [(row[0], *row[3:]) for row in rows]
    )


def test_empty_table_and_extra_columns(spark):
    assert dedup_embeddings(vectors(spark, [])).count() == 0
    assert_preserves_other_columns(
        vectors(spark, [(1, [1.0], 1)]), dedup_embeddings, "n_links"
    )
