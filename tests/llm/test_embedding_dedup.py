"""Tests for the cosine similarity join against a brute-force reference."""

import numpy as np
import pytest

from codelore.llm.embedding_dedup import CosineDedupConfig, find_near_duplicate_vectors
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    assert_same_tuples,
    brute_force_components,
    table,
)


def make_near_threshold_vectors() -> list[list[float]]:
    """Generate loose clusters, a dense cluster, exact and scaled copies, and mixed dimensions."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 20))
    loose_clusters = centroids.repeat(6, axis=0) + 0.33 * rng.normal(size=(180, 20))
    dense_cluster = centroids[0] + 0.02 * rng.normal(size=(90, 20))
    duplicates = (
        loose_clusters[[7] * 10 + [8, 9]] * np.array([1] * 10 + [1e30, 1e-30])[:, None]
    )
    vectors_20d = (
        np.vstack([loose_clusters, dense_cluster, duplicates, np.eye(20)])
        .astype(np.float32)
        .tolist()
    )
    return vectors_20d + rng.normal(size=(30, 3)).astype(np.float32).tolist() + [[2.0]]


@pytest.mark.parametrize(
    "rule",
    [CosineDedupConfig(), CosineDedupConfig(0.8, block_width=3, cell_numbers=200)],
    ids=["whole", "grid"],
)
def test_groups_match_brute_force(spark, rule):
    valid_vectors = make_near_threshold_vectors()
    ids = np.random.default_rng(1).permutation(1000).tolist()
    ids[5], ids[100] = None, ids[20]
    rows = list(zip(ids, valid_vectors + INVALID_VECTORS * 2))
    unit_vectors = [
        np.array(vector) / np.linalg.norm(vector) for vector in valid_vectors
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        comparable = max(a, b) < len(unit_vectors) and len(unit_vectors[a]) == len(
            unit_vectors[b]
        )
        return comparable and unit_vectors[a] @ unit_vectors[b] >= rule.threshold

    components = brute_force_components(ids[: len(rows)], is_near_duplicate)
    assert_same_tuples(
        find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, rows), rule),
        [
            (vec_id, degree, component_id, vec_id == component_id)
            for vec_id, (component_id, degree) in zip(ids, components)
        ],
    )


def test_empty_table_has_no_groups(spark):
    assert not find_near_duplicate_vectors(table(spark, EMBEDDING_SCHEMA, [])).collect()
