"""Tests for graph-based nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from codelore.llm.nearest_neighbours import (
    build_graph_index,
    tune_beam_width,
    measure_recall,
    search_graph_index,
)
from codelore.llm.small_world import build_layers, search_layers
from tests.building import collect_sorted_tuples
from tests.llm.corpus import EMBEDDING_SCHEMA, INVALID_VECTORS, get_executed_plan, table


@pytest.mark.parametrize("clusters", [0, 12])
def test_full_shard_has_high_recall(clusters):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8192 + 50, 64))
    if clusters:
        points = points / 10 + rng.choice(rng.normal(size=(clusters, 64)), len(points))
    vectors, queries = points[:8192], points[8192:]
    layers = build_layers(vectors, 16, 64)
    assert [len(layer) for layer in layers] == [8192, 512, 32, 2]
    approximate, _ = search_layers(vectors, layers, queries, 192)
    exact = [np.square(vectors - query).sum(axis=1).argsort()[:10] for query in queries]
    assert (
        np.mean(
            [np.isin(top_k, nodes[:10]) for top_k, nodes in zip(exact, approximate)]
        )
        >= 0.95
    )


@pytest.mark.parametrize("clusters", [0, 12])
def test_incrementally_built_graph_has_valid_links_and_high_recall(clusters):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000 + 50, 32))
    if clusters:
        points = points / 10 + rng.choice(rng.normal(size=(clusters, 32)), len(points))
    vectors, queries = points[:3000], points[3000:]
    layers = build_layers(vectors, 16, 64, seed_nodes=1)
    for layer in layers:
        for node, row in enumerate(layer):
            neighbours = row[row >= 0].tolist()
            assert len({node, *neighbours}) == len(neighbours) + 1 and max(
                neighbours
            ) < len(layer)
    approximate, _ = search_layers(vectors, layers, queries, 64)
    exact = [np.square(vectors - query).sum(axis=1).argsort()[:10] for query in queries]
    assert (
        np.mean(
            [np.isin(top_k, nodes[:10]) for top_k, nodes in zip(exact, approximate)]
        )
        >= 0.95
    )


def test_sharded_search_is_exact_on_small_table_with_edge_cases(spark, tmp_path):
    grid = np.random.default_rng(1).integers(1, 4, (120, 4)).astype(float).tolist()
    outliers = [[2.0**100] * 4, [1.0, 2.0], [3.0, 5.0], [7.0]]
    valid_vectors = dict(enumerate(grid + [[9.0] * 4] * 60 + outliers))
    rows = [
        *valid_vectors.items(),
        *enumerate(INVALID_VECTORS, 500),
        (3, valid_vectors[3]),
        (None, valid_vectors[3]),
    ]
    embeddings_df = table(spark, EMBEDDING_SCHEMA, rows)
    build_graph_index(embeddings_df, shard_rows=60).write.parquet(
        str(tmp_path / "index")
    )
    hits_df = search_graph_index(
        spark.read.parquet(str(tmp_path / "index")), embeddings_df
    )

    expected = []
    for query_id, query in valid_vectors.items():
        candidates = (
            (n, v)
            for n, v in valid_vectors.items()
            if n != query_id and len(v) == len(query)
        )
        ranked = sorted(
            (math.sqrt(np.square(np.subtract(query, v)).sum()), n)
            for n, v in candidates
        )
        expected += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:10], 1)
        ]
    assert collect_sorted_tuples(hits_df) == expected
    assert get_executed_plan(hits_df).count("Exchange") == 1


def test_recall_increases_with_beam_width(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 48)).tolist()
    embeddings_df = table(spark, EMBEDDING_SCHEMA, enumerate(vectors))
    index_df = build_graph_index(embeddings_df, links=4, candidates=16)
    queries_df = embeddings_df.where("vec_id < 40")
    narrow_recall, wide_recall = (
        measure_recall(index_df, queries_df, beam=n) for n in (1, 400)
    )
    assert narrow_recall < 0.9 < wide_recall
    beam = tune_beam_width(index_df, queries_df, recall=0.8)
    narrow_recall, wide_recall = (
        measure_recall(index_df, queries_df, beam=n) for n in (beam // 2, beam)
    )
    assert narrow_recall < 0.8 <= wide_recall


def test_empty_input_returns_no_hits(spark):
    empty_df = table(spark, EMBEDDING_SCHEMA, [])
    assert not search_graph_index(build_graph_index(empty_df), empty_df).collect()
