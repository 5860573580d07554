"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2020).

Nodes arrive in random order, and each layer holds a prefix of the nodes in the layer below. A layer
is a matrix with one row of neighbours per node, padded with -1. Construction and search both
process nodes or queries in batches so that NumPy can vectorize the work.
"""

import numpy as np

from codelore.llm.batches import concat_ranges
from codelore.operators.matrices import squared_norms

# Number of elements in the largest array allocated per batch.
_ELEMENTS_PER_BATCH = 1 << 21
# Up to this many nodes, matrix multiplication finds candidates faster than graph search.
SEED_NODES = 8192
# Nodes in the same batch cannot find each other, so limit each batch to a fraction of the graph.
_EXISTING_NODES_PER_INSERT = 8


def build_layers(
    vectors: np.ndarray, n_links: int, n_candidates: int, seed_nodes: int = SEED_NODES
) -> list[np.ndarray]:
    """Return the graph layers, bottom first. Each has 1/`n_links` of the nodes in the layer below.

    Each node is linked bidirectionally to a diverse subset of its `n_candidates` nearest
    predecessors. After the first `seed_nodes`, nodes are inserted in batches and find candidates by
    searching the partial graph. An extra link to the next node keeps every node reachable.
    """
    sizes, layers = [len(vectors)], []
    while sizes[-1] // n_links > 1:
        sizes.append(sizes[-1] // n_links)
    for size in reversed(sizes):
        layer = np.full(
            (size, 2 * n_links if size == len(vectors) else n_links), -1, np.int32
        )
        n_inserted = min(seed_nodes, size)
        _insert_nodes(
            vectors,
            layer,
            np.arange(n_inserted),
            _find_nearest_predecessors(vectors[:n_inserted], n_candidates),
            n_links,
        )
        while n_inserted < size:
            batch = np.arange(
                n_inserted,
                min(n_inserted + n_inserted // _EXISTING_NODES_PER_INSERT + 1, size),
            )
            partial_layers = [
                layer[:n_inserted],
                *(upper for upper in layers if len(upper) <= n_inserted),
            ]
            nearest, _ = search_layers(
                vectors[:n_inserted], partial_layers, vectors[batch], n_candidates
            )
            _insert_nodes(vectors, layer, batch, nearest, n_links)
            n_inserted += len(batch)
        successors = (np.arange(size, dtype=np.int32) + 1) % size
        successors[(layer == successors[:, None]).any(axis=1)] = -1
        layers.insert(0, np.column_stack([layer, successors]))
    return layers


def search_layers(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam_width` nearest nodes found per query and their squared distances, ascending.

    A greedy descent through the upper layers finds the entry point for the bottom layer.
    """
    batch_size = max(
        _ELEMENTS_PER_BATCH
        // (layers[0].shape[1] * vectors.shape[1] + len(vectors) // 8),
        1,
    )
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        entry_points = np.zeros(len(batch), np.int64)
        for layer in layers[:0:-1]:
            entry_points = _beam_search(vectors, layer, batch, entry_points, 1)[0][:, 0]
        results.append(
            _beam_search(
                vectors, layers[0], batch, entry_points, min(beam_width, len(vectors))
            )
        )
    nodes, distances = map(np.concatenate, zip(*results))
    return nodes, distances


def _find_nearest_predecessors(vectors: np.ndarray, n_candidates: int) -> np.ndarray:
    """Return each node's nearest lower-indexed nodes, padded with -1."""
    n, norms = len(vectors), squared_norms(vectors)
    predecessors = np.full((n, n_candidates), -1)
    batch_size = max(_ELEMENTS_PER_BATCH // n, 1)
    for start in range(1, n, batch_size):
        nodes = np.arange(start, min(start + batch_size, n))
        distances = norms[: nodes[-1]] - 2 * vectors[nodes] @ vectors[: nodes[-1]].T
        distances[:, start:][nodes[:, None] <= nodes[:-1]] = np.inf
        width = min(n_candidates, nodes[-1])
        nearest = np.argpartition(distances, width - 1, axis=1)[:, :width]
        predecessors[nodes, :width] = np.where(nearest < nodes[:, None], nearest, -1)
    return predecessors


def _insert_nodes(
    vectors: np.ndarray,
    layer: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    n_links: int,
) -> None:
    """Link each node bidirectionally to up to `n_links` of its candidate neighbours.

    Links beyond a node's maximum degree are merged in rounds, each pruned to a diverse subset.
    """
    selected = _select_neighbours_batched(vectors, nodes, candidates, n_links)
    max_degree = layer.shape[1]
    source = nodes[np.nonzero(selected >= 0)[0]]
    target = selected[selected >= 0]
    source, target = np.r_[source, target], np.r_[target, source]
    order = np.argsort(source, kind="stable")
    affected_nodes, new_link_counts = np.unique(source, return_counts=True)
    source, target = source[order], target[order]
    slot = concat_ranges((layer[affected_nodes] >= 0).sum(axis=1), new_link_counts)
    fits = slot < max_degree
    layer[source[fits], slot[fits]] = target[fits]
    for round_idx in range(1, int(slot.max(initial=0)) // max_degree + 1):
        in_round = slot // max_degree == round_idx
        overflow_nodes, row = np.unique(source[in_round], return_inverse=True)
        merged_links = np.hstack(
            [layer[overflow_nodes], np.full((len(overflow_nodes), max_degree), -1)]
        )
        merged_links[row, max_degree + slot[in_round] % max_degree] = target[in_round]
        layer[overflow_nodes] = _select_neighbours_batched(
            vectors, overflow_nodes, merged_links, max_degree
        )


def _select_neighbours_batched(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, most: int
) -> np.ndarray:
    """Run `_select_diverse_neighbours` in batches to bound memory use."""
    batch_size = max(
        _ELEMENTS_PER_BATCH
        // (candidates.shape[1] * (candidates.shape[1] + vectors.shape[1])),
        1,
    )
    batches = (
        slice(start, start + batch_size) for start in range(0, len(nodes), batch_size)
    )
    return np.vstack(
        [
            _select_diverse_neighbours(vectors, nodes[batch], candidates[batch], most)
            for batch in batches
        ]
    )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, most: int
) -> np.ndarray:
    """Select up to `most` neighbours per node from `candidates`, where -1 is padding.

    Candidates are visited nearest first, and pruned if they are closer to a selected neighbour than
    to the node. Pruned candidates fill any remaining slots.
    """
    displacements = vectors[candidates] - vectors[nodes, None]
    dot_products = displacements @ displacements.transpose(0, 2, 1)
    distances = np.where(candidates >= 0, np.einsum("nii->ni", dot_products), np.inf)
    order = np.argsort(distances, axis=1, kind="stable")
    rows = np.arange(len(nodes))
    pruned = candidates < 0
    selected = np.zeros(candidates.shape, bool)
    for column in order.T:
        is_selected = selected[rows, column] = ~pruned[rows, column]
        pruned |= is_selected[:, None] & (
            2 * dot_products[rows, column] > distances[rows, column, None]
        )
    priority_order = np.argsort(
        ~np.take_along_axis(selected, order, 1), axis=1, kind="stable"
    )[:, :most]
    neighbours = np.take_along_axis(
        candidates, np.take_along_axis(order, priority_order, 1), 1
    )
    return np.pad(
        neighbours, ((0, 0), (0, most - neighbours.shape[1])), constant_values=-1
    )


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded node until its `beam_width` nearest are expanded."""
    nodes = np.full((len(queries), beam_width), -1)
    distances = np.full((len(queries), beam_width), np.inf)
    nodes[:, 0], distances[:, 0] = entry_points, squared_norms(
        vectors[entry_points] - queries
    )
    unexpanded = nodes >= 0
    # The padding value -1 indexes the extra last column, so it always counts as visited.
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = visited[np.arange(len(queries)), entry_points] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        beam_idx = unexpanded[active].argmax(axis=1)
        unexpanded[active, beam_idx] = False
        neighbours = layer[nodes[active, beam_idx]]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        neighbour_distances = np.full(neighbours.shape, np.inf)
        query_idx = np.repeat(active, is_new.sum(axis=1))
        neighbour_distances[is_new] = squared_norms(
            vectors[neighbours[is_new]] - queries[query_idx]
        )
        merged = np.hstack([distances[active], neighbour_distances])
        top_k = np.argsort(merged, axis=1, kind="stable")[:, :beam_width]
        distances[active] = np.take_along_axis(merged, top_k, 1)
        nodes[active] = np.take_along_axis(
            np.hstack([nodes[active], neighbours]), top_k, 1
        )
        unexpanded[active] = np.take_along_axis(
            np.hstack([unexpanded[active], is_new]), top_k, 1
        )
    return nodes, distances
