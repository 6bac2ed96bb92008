"""Test quantized similarity search against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tallyloom.llm.embeddings import (
    VECTORS_PER_SHARD,
    SimilaritySearchConfig,
    near_duplicate_vectors,
)
from tallyloom.llm.quantizer import train_quantizer
from tallyloom.sources.memory import from_rows
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import assert_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors():
    """Generate near-threshold pairs, a dense cluster and exact duplicates, with varying norms."""
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(700, 60)))
    perturbed = base + l2_normalize(rng.normal(size=base.shape)) * rng.uniform(
        0.35, 0.42, (700, 1)
    )
    cluster = base[0] + 0.03 * rng.normal(size=(300, 60))
    vectors = np.vstack(
        [base, perturbed * 7, cluster, cluster[:50], cluster[:50]]
    ).astype(np.float32)
    labels = np.concatenate(
        [np.arange(700) % 2, np.arange(700) % 4 % 3, np.zeros(400, int)]
    )
    return vectors, labels


@pytest.fixture(scope="module")
def planted(spark):
    vectors, labels = make_near_duplicate_vectors()
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)
    return from_rows(spark, rows, EMBEDDINGS_SCHEMA)


@pytest.fixture(scope="module")
def brute_force():
    vectors, labels = make_near_duplicate_vectors()
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]


@pytest.mark.parametrize("shard", [VECTORS_PER_SHARD.default, 60])
def test_search_matches_brute_force(spark, configure, planted, brute_force, shard):
    configure({VECTORS_PER_SHARD.setting: shard})
    assert_rows(
        near_duplicate_vectors(planted, SimilaritySearchConfig(sample_size=1_000)),
        brute_force,
    )


def test_recall_stays_high_with_fewer_probes(planted, brute_force):
    actual_degrees = dict(
        row[:2]
        for row in near_duplicate_vectors(
            planted, SimilaritySearchConfig(reach=0.15)
        ).collect()
    )
    assert all(actual_degrees[vec_id] <= degree for vec_id, degree, _, _ in brute_force)
    paired_ids = [vec_id for vec_id, degree, _, _ in brute_force if degree == 1]
    assert len(paired_ids) > 400 and sum(
        actual_degrees[vec_id] for vec_id in paired_ids
    ) >= 0.9 * len(paired_ids)


def test_asymmetric_distances_match_distances_to_decoded_points():
    points = l2_normalize(np.random.default_rng(1).normal(size=(2_000, 16)))
    quantizer = train_quantizer(points, lists=5)
    list_ids, _ = quantizer.probe(points, 0.0)
    codes, errors = quantizer.encode(points, list_ids)
    query_indices = np.array([3, 7])
    lookup_tables = quantizer.lookup_tables(points[:10])
    distances = quantizer.asymmetric_distances(
        points, lookup_tables, query_indices, 2, codes[list_ids == 2]
    )
    decoded = quantizer.decode(codes, list_ids)[list_ids == 2]
    assert distances == pytest.approx(
        ((points[query_indices, None] - decoded) ** 2).sum(axis=2)
    )
    assert (
        errors.mean()
        < 0.6 * np.linalg.norm(points - quantizer.centroids[list_ids], axis=1).mean()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        (31, [3e38, 1e37], 1),
        (30, [1e-40, 0], 1),
        (30, [1e-40, 0], 1),
    ]
    rows += [(40, [1.0] + [0.0] * 30, 1), (41, [1.0] + [0.0] * 29 + [0.1], 1)]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(from_rows(spark, rows, EMBEDDINGS_SCHEMA))
    )
    duplicates = [
        *[(30, 2, 30, True)] * 2,
        (31, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert_rows(result_df, [*singletons, *duplicates, (None, 0, None, True)])
