"""Tests that word-count dot products stay exact when several items are packed into one number."""

import numpy as np
import pytest

from codelore.operators import counts, scoring
from codelore.operators.matrices import squared_norms
from tests.test_search_scale import (
    make_count_vectors,
    collect_emitted_hits,
    make_query_and_item_tables,
    compute_exact_hits,
)


def compute_packed_dot_products(
    queries: np.ndarray, items: np.ndarray, thresholds: np.ndarray
) -> dict[int, list]:
    upper_bounds = np.sqrt(squared_norms(queries) * squared_norms(items).max())
    batches = counts.packed_dot_products(
        queries, np.arange(len(queries)), items, thresholds, upper_bounds
    )
    return {
        row: row_dots
        for rows, dots in batches
        for row, row_dots in zip(rows.tolist(), dots.tolist())
    }


@pytest.mark.parametrize("largest", [1, 3, 5, 12, 60, 127])
@pytest.mark.parametrize("count", [1, 7, 100])
def test_packed_dot_products_are_exact_and_include_all_queries_meeting_threshold(
    largest, count
):
    rng = np.random.default_rng(largest)
    items = rng.integers(-largest, largest + 1, (count, 40)).astype(np.int8)
    random_queries = rng.integers(-largest, largest + 1, (150, 40)).astype(np.int8)
    queries = np.vstack([items, -items, random_queries, np.zeros_like(items[:1])])
    expected = queries.astype(np.int64) @ items.T.astype(np.int64)
    thresholds = expected.max(axis=1) + rng.choice(
        [-1e9, -1, -0.5, 0, 0, 0.5, 1e9], len(queries)
    )
    actual = compute_packed_dot_products(queries, items, thresholds)
    assert set(actual) >= set(np.flatnonzero(expected.max(axis=1) >= thresholds))
    assert actual == {row: expected[row].tolist() for row in actual}


@pytest.mark.parametrize("dot", [255, 256, 511, 512, 4095, 4096])
def test_boundary_dot_products_do_not_overflow_into_adjacent_bit_field(dot):
    width = next(
        size for size in range(1, dot + 1) if dot % size == 0 and dot // size <= 127
    )
    items = np.outer([1, -1, -1, 1, 1, 1, -1] * 3, np.ones(width)).astype(np.int8)
    queries = items[:2] * np.int8(dot // width)
    expected = queries.astype(np.int64) @ items.T.astype(np.int64)
    assert compute_packed_dot_products(queries, items, np.full(2, float(dot))) == dict(
        enumerate(expected.tolist())
    )


def test_long_texts_are_scored_without_unpacked_multiplication(monkeypatch):
    queries = make_count_vectors(40, 120)
    items = make_count_vectors(1500, 100)
    monkeypatch.setattr(
        scoring._QueryBatch, "_by_multiplying", lambda *_: pytest.fail("unpacked")
    )
    assert collect_emitted_hits(
        *make_query_and_item_tables(queries, items)
    ) == compute_exact_hits(queries, items)
