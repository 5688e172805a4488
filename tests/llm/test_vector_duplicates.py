"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    reference_connected_components,
    with_conflicting_columns,
)
from tidemart.llm.quantizer import Quantizer, l2_normalize
from tidemart.llm.queries import embedding_duplicates
from tidemart.llm.tables import read_embeddings
from tidemart.llm.vector_duplicates import (
    MIN_COSINE,
    IndexSettings,
    estimate_link_recall,
    vector_duplicate_groups,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = (unit_vectors @ unit_vectors.T >= MIN_COSINE) & (
        labels[:, None] == labels
    )
    return is_similar & ~np.eye(len(unit_vectors), dtype=bool)


def collect_duplicate_groups(
    spark, vectors: np.ndarray, labels: np.ndarray, **settings
) -> list:
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    return sorted(
        vector_duplicate_groups(
            embeddings_df, settings=IndexSettings(**settings)
        ).collect()
    )


def test_recall_near_threshold_with_index_trained_on_sample(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            7 * rotate_vectors(rng, base_vectors, rng.uniform(0.925, 0.94, 2000)),
        ]
    )
    labels = np.tile(np.arange(2000) % 2, 2)
    actual = np.array(
        [
            row.n_links
            for row in collect_duplicate_groups(
                spark, vectors, labels, sample_numbers=64_000
            )
        ]
    )
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.97


@pytest.mark.parametrize("tile_members", [1024, 16])
def test_dense_cluster_with_exact_duplicates_matches_brute_force(
    spark, small_keys_are_hot, tile_members
):
    rng = np.random.default_rng(2)
    center = np.tile(l2_normalize(rng.normal(size=(1, 20))), (300, 1))
    cluster = rotate_vectors(rng, center, rng.uniform(0.9, 1, 300))
    vectors = np.vstack(
        [cluster, cluster[:5].repeat(20, axis=0), rng.normal(size=(300, 20))]
    )
    vectors = rng.permutation(vectors)
    labels = rng.integers(2, size=700)
    rows = collect_duplicate_groups(
        spark, vectors, labels, max_lists=3, recall=1, tile_members=tile_members
    )
    adjacency = brute_force_adjacency(vectors, labels)
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    component_ids = reference_connected_components(
        range(700), np.argwhere(adjacency).tolist()
    )
    assert [row[2:] for row in rows] == [
        (component_ids[n], component_ids[n] == n) for n in range(700)
    ]


def test_recall_is_estimated_from_sampled_queries(spark):
    rows = [(n, [1.0, n / 100], 1) for n in range(5)] + [
        (5, [1.0, 0.0], 2),
        (10, None, 1),
    ]
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    groups_df = spark.createDataFrame(
        [(0, 3), (1, 4), (5, 0), (10, 0)], "vec_id long, n_links long"
    )
    assert estimate_link_recall(embeddings_df, groups_df, every=5) == 3 / 4
    assert (
        estimate_link_recall(embeddings_df.filter("label = 2"), groups_df, every=5)
        is None
    )


def test_approximate_distances_are_within_quantization_error():
    unit_vectors = l2_normalize(np.random.default_rng(3).normal(size=(1500, 30)))
    quantizer = Quantizer.fit(unit_vectors[:1000], lists=1)
    codes, errors = quantizer.encode(unit_vectors, np.zeros(1500, int))
    exact_distances = np.linalg.norm(unit_vectors[:50, None] - unit_vectors, axis=2)
    assert codes.shape == (1500, 4) and errors.mean() < 0.6
    assert (
        np.abs(quantizer.distances(unit_vectors[:50], 0, codes) - exact_distances)
        <= errors + 1e-4
    ).all()


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [(22, [1.0, 0.0], 2), (23, [1.0, 0.0, 0.0], 1)]
    duplicates = [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 1e-302], 1),
        (31, [1e-300, 1e-302], 1),
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows + duplicates, EMBEDDINGS_SCHEMA), "key", "n_links"
    )
    actual = vector_duplicate_groups(embeddings_df).collect()
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected = [*singletons, (30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert vector_duplicate_groups(embeddings_df.filter("false")).collect() == []


def test_query_returns_link_count_for_every_vector(spark, sample_data):
    rows = sorted(read_embeddings(spark, sample_data).collect())
    adjacency = brute_force_adjacency(
        *(np.array([row[name] for row in rows]) for name in ("embedding", "label"))
    )
    expected = dict(zip((row.vec_id for row in rows), adjacency.sum(axis=1)))
    assert (
        collect_by_id(embedding_duplicates(spark, sample_data), "n_links") == expected
    )
