"""Tests for lineage and trace trees on deep, dense and cyclic graphs."""

import random
from collections import defaultdict, deque

import pytest

from codelore.operators import lineage
from codelore.operators.traces import build_trace_tree
from tests.building import at, make_df, collect_sorted_tuples

LINEAGE_EDGE_SCHEMA = "table_name int, source_name int"


def bfs_shortest_paths(edges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    adjacency, paths = defaultdict(set), []
    for table, source in edges:
        adjacency[table].add(source)
    for start in list(adjacency):
        distances, queue = {start: 0}, deque([start])
        while queue:
            table = queue.popleft()
            for source in adjacency[table] - distances.keys():
                distances[source] = distances[table] + 1
                queue.append(source)
        paths += [(start, source, hops) for source, hops in distances.items() if hops]
    return sorted(paths)


@pytest.mark.parametrize("steps_per_read", [0, 4, 1000])
def test_shortest_paths_match_bfs_for_any_step_limit(
    spark, monkeypatch, steps_per_read
):
    monkeypatch.setattr(lineage, "_MAX_STEPS_PER_READ", steps_per_read)
    rng = random.Random(5)
    edges = [tuple(rng.sample(range(25), 2)) for _ in range(45)]
    assert collect_sorted_tuples(
        lineage.find_shortest_paths(make_df(spark, LINEAGE_EDGE_SCHEMA, edges))
    ) == bfs_shortest_paths(edges)


def test_finds_all_shortest_paths_through_high_degree_node(spark, configure):
    configure({"hotKeyRows": 50})
    edges = (
        [(n, 0) for n in range(1, 30)]
        + [(0, n) for n in range(25, 60)]
        + [(59, 60), (3, 60)]
    )
    assert collect_sorted_tuples(
        lineage.find_shortest_paths(make_df(spark, LINEAGE_EDGE_SCHEMA, edges))
    ) == bfs_shortest_paths(edges)


def test_long_lineage_chain_is_fully_traversed(spark):
    edges = [(n, n + 1) for n in range(1100)] + [(-n, 1100) for n in range(1, 20_000)]
    paths = lineage.find_shortest_paths(
        make_df(spark, LINEAGE_EDGE_SCHEMA, edges)
    ).where("table_name >= 0")
    correct_paths = paths.where("hops = source_name - table_name")
    assert correct_paths.count() == paths.count() == 1100 * 1101 // 2


def test_trace_tree_resolves_deep_trace_and_leaves_cycle_unresolved(spark, configure):
    configure({"broadcastBytes": 0})
    spans = [(n, 1, n - 1 if n else None) for n in range(1100)] + [
        (-1, 1, -2),
        (-2, 1, -1),
    ]
    tree = build_trace_tree(
        make_df(spark, "trace_spans", [(*span, None, "s", at(0)) for span in spans])
    )
    assert collect_sorted_tuples(
        tree, "span_id", "root_span_id", "depth", "step_path"
    ) == [
        *((n, None, None, None) for n in (-2, -1)),
        *((n, 0, n, "s" + "/s" * n) for n in range(1100)),
    ]
