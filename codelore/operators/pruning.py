"""Exact branch-and-bound search: each query skips the cells that cannot contain a top-k hit.

All vectors in a cell lie within its stored angular `radius` of the centroid. By the triangle
inequality, their angle to a query is at least the query's angle to the centroid minus the radius,
which gives an upper bound on cosine similarity. An initial search of the nearest few cells gives
each query a `floor`, a lower bound on its k-th best score. Cells whose upper bound is below every
query's floor are never read, and the rest are scored only for the queries whose floor they meet.

Results are always identical to a full scan. The speedup depends on how well the vectors cluster.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from codelore.operators.approximate import CellIndex, Effort, retrieve_approx
from codelore.operators.materialize import materialize, measure, portions, stage_all
from codelore.operators.matrices import (
    group_indices_by_value,
    to_matrix,
    to_ragged_lists,
    unit_rows,
)
from codelore.operators.neighbours import best_candidates, candidate_schema, hit_count
from codelore.operators.scoring import best_matches
from codelore.operators.skew import build_key_filter
from codelore.session import limit

# Allows for rounding error in scores and angles, so a cell with a possible tie is not pruned.
_TOLERANCE = 2e-6
_BOUNDS_BATCH_SIZE = 1 << 21
_NEAREST_CELLS_ONLY = Effort(margin=0, breadth=0)


def retrieve_pruned(
    queries: DataFrame, index: CellIndex, query_key: str, k: int | str = 3
) -> DataFrame:
    """Find the exact top `k` items by cosine similarity for queries with an embedding and a space.

    `k` is a number or a column name. The index is scanned in place, without a shuffle. The output
    columns match `neighbours.nearest`.
    """
    prepared_queries = with_score_floors(
        queries, index, query_key, k
    ).withColumnRenamed(query_key, "query")
    measured_queries = measure(prepared_queries, most=F.max("k"))
    schema = candidate_schema(measured_queries.df, index.vectors, [index.key])
    key = index.key
    n_blocks = math.ceil(
        measured_queries.size / limit(queries.sparkSession, "tileBytes")
    )

    def iter_block_hits() -> Iterator[DataFrame]:
        for block in portions(measured_queries.df, ["query"], n_blocks):
            broadcast_queries = block.sparkSession.sparkContext.broadcast(
                block.toArrow()
            )
            cell_filter = build_key_filter(
                materialize(
                    _select_candidate_cells(index.centres.table.df, broadcast_queries)
                )
            )
            items = cell_filter(index.vectors).select(key, "embedding", "space", "cell")
            candidates = items.mapInArrow(
                lambda batches: _score_candidates(
                    broadcast_queries.value, batches, key
                ),
                schema,
            )
            yield best_candidates(
                candidates, [key], measured_queries.figures["most"] or 1
            )
            broadcast_queries.destroy()

    hits = stage_all(iter_block_hits())
    return hits.select(
        col("query").alias(query_key), "metric", "hit_rank", key, "score"
    )


def with_score_floors(
    queries: DataFrame, index: CellIndex, query_key: str, k: int | str
) -> DataFrame:
    """Add each query's `k` and `floor`: its k-th best score in its k nearest cells, or else -1."""
    queries = queries.select(query_key, "embedding", "space", hit_count(k))
    queries = materialize(queries.where(col("k") > 0))
    k = k if isinstance(k, int) else "k"
    approx_hits = retrieve_approx(queries, index, query_key, k, _NEAREST_CELLS_ONLY)
    floors = approx_hits.select(query_key, "hit_rank", "score").toDF(
        query_key, "k", "floor"
    )
    return queries.join(floors, [query_key, "k"], "left").fillna(-1.0, ["floor"])


def iter_candidate_cell_masks(
    queries: pa.Table, centroids: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches, each with a query-by-cell mask of the cells that may contain a hit."""
    batch_size = max(_BOUNDS_BATCH_SIZE // len(centroids), 1)
    cell_bounds = np.column_stack([centroids, np.cos(radii), np.sin(radii)])
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        max_angle = _angles(query_batch["floor"].to_numpy() - _TOLERANCE)
        # Test angle to centroid <= max_angle + radius as cos(angle) >= cos(max_angle + radius).
        unit_vectors = unit_rows(to_matrix(query_batch["embedding"]))
        in_range = (
            np.column_stack([unit_vectors, -np.cos(max_angle), np.sin(max_angle)])
            @ cell_bounds.T
            >= 0
        )
        yield query_batch, in_range | (max_angle[:, None] >= np.pi - radii)


def _select_candidate_cells(cells: DataFrame, queries: Broadcast) -> DataFrame:
    """Return the cells that at least one query must scan, based on the stored cell bounds."""

    def filter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space_queries, cell_batch in _group_by_space(queries.value, batches):
            centroids = unit_rows(to_matrix(cell_batch["centre"]))
            is_candidate = np.zeros(len(cell_batch), bool)
            for _, mask in iter_candidate_cell_masks(
                space_queries, centroids, cell_batch["radius"].to_numpy()
            ):
                is_candidate |= mask.any(axis=0)
            yield cell_batch.select(["cell"]).filter(is_candidate)

    return cells.select("space", "cell", "centre", "radius").mapInArrow(
        filter_cells, "cell long"
    )


def _score_candidates(
    queries: pa.Table, batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Score each batch's vectors, cell by cell, against the queries that may have a hit there.

    Bounds are recomputed from each batch's vectors, so queries need not carry a list of cells.
    """
    for space_queries, items in _group_by_space(queries, batches):
        items = items.sort_by("cell")
        _, starts, cell_indices = np.unique(
            items["cell"], return_index=True, return_inverse=True
        )
        unit_vectors = unit_rows(to_matrix(items["embedding"]))
        centroids = unit_rows(np.add.reduceat(unit_vectors, starts))
        radii = np.maximum.reduceat(
            _angles((unit_vectors * centroids[cell_indices]).sum(axis=1)), starts
        )
        items = items.select([key, "embedding"]).append_column(
            "space", pa.array(cell_indices)
        )
        for query_batch, mask in iter_candidate_cell_masks(
            space_queries, centroids, radii
        ):
            _prune_by_approximate_score(
                mask, query_batch, np.split(unit_vectors.astype(np.float32), starts[1:])
            )
            routed = pa.table(
                {
                    "query": np.arange(len(query_batch)),
                    "embedding": query_batch["embedding"],
                    "k": query_batch["k"],
                    "spaces": to_ragged_lists(mask.nonzero()[1], mask.sum(axis=1)),
                }
            )
            for matches in best_matches(
                routed.filter(mask.any(1)), [items], [key], ["cosine"]
            ):
                matched_queries = query_batch.select(["query", "floor"]).take(
                    matches["query"]
                )
                query_keys, floors = (
                    column.combine_chunks() for column in matched_queries.columns
                )
                meets_floor = pc.greater_equal(matches["score"], floors)
                yield matches.set_column(0, "query", query_keys).filter(meets_floor)


def _prune_by_approximate_score(
    mask: np.ndarray, queries: pa.Table, cells: list[np.ndarray]
) -> None:
    """Clear `mask` in place where a cell's best float32 score is safely below the query's floor."""
    unit_vectors = unit_rows(to_matrix(queries["embedding"])).astype(np.float32)
    error_bound = (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
    thresholds = queries["floor"].to_numpy() - _TOLERANCE - error_bound
    for query_mask, cell_vectors in zip(mask.T, cells):
        query_indices = np.flatnonzero(query_mask)
        for batch_indices in np.array_split(
            query_indices,
            len(query_indices) * len(cell_vectors) // _BOUNDS_BATCH_SIZE + 1,
        ):
            query_mask[batch_indices] = (
                cell_vectors @ unit_vectors[batch_indices].T
            ).max(axis=0) >= thresholds[batch_indices]


def _group_by_space(
    queries: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Yield the queries and rows for each space in each batch, skipping spaces without queries."""
    indices_by_space = group_indices_by_value(queries["space"].to_numpy())
    queries_by_space = {
        space: queries.take(indices) for space, indices in indices_by_space.items()
    }
    for batch in batches:
        for space, indices in group_indices_by_value(batch["space"].to_numpy()).items():
            if space in queries_by_space:
                yield queries_by_space[space], batch.take(indices)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
