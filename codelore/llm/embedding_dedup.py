"""Exact cosine similarity self-join of vectors, using the pigeonhole principle over subspaces.

Unit vectors with cosine similarity of at least c lie within a squared distance of 2 - 2c. After a
random rotation, the dimensions are split into blocks, each with a proportional share of that
distance budget, so a linked pair must be within budget in at least one block. Each block is
range-joined over a grid: a vector is assigned to one home cell and replicated to the
higher-numbered cells within range. Candidate pairs are verified on the full vectors, and each link
is emitted only by the block in which its vectors are closest.

Identical vectors are deduplicated before the join, and skewed cells are split into tiles. The grid
and the blocks reduce the work by a large factor, but as with any exact join of unstructured
vectors, it is still quadratic in the number of vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from codelore.llm.batches import group_batches_by_key, row_slices
from codelore.llm.columns import digest, is_finite_nonzero
from codelore.llm.links import LINK_STATS_SCHEMA, LinkStats, assign_components
from codelore.llm.sharing import share
from codelore.operators.materialize import measure, stage
from codelore.operators.matrices import squared_norms, to_lists, to_matrix
from codelore.operators.skew import skew_lookup_join

# Unit vectors and the rotation are rounded to multiples of this step. Their products and sums are
# then exact in double precision, so rotated vectors are bit-identical across tasks.
_QUANTIZATION_STEP = 2.0**-24
# Added to each block's distance budget; far exceeds quantization and single-precision error.
_TOLERANCE = 1e-5
# Number of elements in the largest array processed in one step.
_ELEMENTS_PER_BATCH = 1 << 19
_TILE_BITS = 20


@dataclass(frozen=True)
class CosineDedupConfig:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    The other settings affect only performance: `block_width` is the number of dimensions per block,
    and `cell_numbers` is the target number of elements (vectors times dimensions) per grid cell.
    """

    threshold: float = 0.9
    block_width: int = 8
    cell_numbers: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold < 1 or self.block_width < 1 or self.cell_numbers < 1:
            raise ValueError(
                "the threshold must lie in (0, 1), and sizes must be positive"
            )


class _Points(NamedTuple):
    """Double-precision vectors, their norms, and their rotated unit vectors split into blocks."""

    vectors: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray


@dataclass(frozen=True)
class _Grid:
    """The rotation matrix, per-block distance budget, and split points for each block axis."""

    rotation: np.ndarray
    block_width: int
    budget: float
    cuts: tuple[np.ndarray, ...] = ()

    @property
    def n_blocks(self) -> int:
        return self.rotation.shape[1] // self.block_width

    def points(self, embeddings: pa.Array | pa.ChunkedArray) -> _Points:
        vectors = to_matrix(embeddings).astype(np.float64)
        # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(squared_norms(vectors))
        rotated = _quantize(vectors / norms[:, None]) @ self.rotation
        return _Points(
            vectors, norms, rotated.reshape(len(vectors), -1, self.block_width)
        )

    def cells(
        self, points: _Points, block: int, max_sq_dist: float
    ) -> tuple[np.ndarray, ...]:
        """Return (row, cell, is_home) for each point's home cell and later cells within range."""
        rows = np.arange(len(points.norms))
        cells = np.zeros_like(rows)
        home_cells = np.zeros_like(rows)
        sq_dists = np.zeros(len(rows))
        for axis, splits in enumerate(self.cuts):
            values = points.blocks[:, block, axis]
            edges = np.r_[-np.inf, splits[block], np.inf]
            home_cells = home_cells * (len(edges) - 1) + np.searchsorted(
                splits[block], values
            )
            nearest = np.clip(values[rows, None], edges[:-1], edges[1:])
            sq_dists = sq_dists[:, None] + np.square(nearest - values[rows, None])
            in_range, interval = np.nonzero(sq_dists <= max_sq_dist)
            rows = rows[in_range]
            sq_dists = sq_dists[in_range, interval]
            cells = cells[in_range] * (len(edges) - 1) + interval
        is_home_or_later = cells >= home_cells[rows]
        rows = rows[is_home_or_later]
        cells = cells[is_home_or_later]
        return rows, cells * self.n_blocks + block, cells == home_cells[rows]


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineDedupConfig = CosineDedupConfig()
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row (vec_id, embedding).

    `n_links` counts the other directly linked rows, `component_id` is the smallest id in the
    connected component, and `kept` marks the rows with that id. Vectors of different dimensions
    never link to each other. Null, zero and non-finite vectors have no links. Rows with a null id
    also have no links; they are kept and have a null component. Rows with duplicate ids are all
    compared and share a component.
    """
    rows = embeddings.select(col("vec_id").cast("long").alias("id"), "embedding")
    is_valid = col("id").isNotNull() & is_finite_nonzero("embedding")
    rows = rows.withColumn("digest", when(is_valid, digest("embedding")))
    distinct_vectors = rows.where(is_valid).groupBy("digest", "embedding")
    distinct_vectors = stage(
        distinct_vectors.agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )

    dim_col = size("embedding")
    stats_by_dim = (
        _compute_link_stats(
            distinct_vectors.where(dim_col == dim), dim, n_vectors, config
        )
        for dim, n_vectors in distinct_vectors.groupBy(dim_col)
        .count()
        .where("count > 1")
        .collect()
    )
    empty_stats = embeddings.sparkSession.createDataFrame([], LINK_STATS_SCHEMA).limit(
        0
    )
    link_stats = reduce(DataFrame.union, stats_by_dim, empty_stats)
    labelled = assign_components(rows.drop("embedding"), distinct_vectors, link_stats)
    is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
    return labelled.select(
        col("id").alias("vec_id"), "n_links", "component_id", is_kept
    )


def _compute_link_stats(
    vectors: DataFrame, dim: int, n_vectors: int, config: CosineDedupConfig
) -> DataFrame:
    """Compute link statistics for distinct vectors of the same dimension."""
    rows_per_cell = max(config.cell_numbers // dim, 1)
    grid = _fit_grid(vectors, dim, n_vectors, rows_per_cell, config)
    grid = share(vectors.sparkSession, grid)

    cell_counts = (
        _replicate_to_cells(vectors, grid, 0.0, [])
        .where("resident")
        .groupBy("cell")
        .count()
    )
    n_tiles = least(F.round(col("count") / rows_per_cell), lit(1 << _TILE_BITS)).cast(
        "long"
    )
    skewed_cells = measure(
        cell_counts.select("cell", n_tiles.alias("n_tiles")).where("n_tiles > 1")
    )
    replicas = _replicate_to_cells(vectors, grid, grid.value.budget, vectors.columns)
    replicas = skew_lookup_join(replicas, skewed_cells, ["cell"], "left").fillna(
        1, ["n_tiles"]
    )
    # Within a skewed home cell, hash each vector to one tile and replicate it to the later tiles.
    home_tile = when(col("resident"), pmod(xxhash64("digest"), col("n_tiles")))
    tiles = sequence(coalesce(home_tile, lit(0)), col("n_tiles") - 1)
    replicas = replicas.withColumn("tile", explode(tiles)).select(
        (shiftleft("cell", _TILE_BITS) + col("tile")).alias("place"),
        col("tile").eqNullSafe(home_tile).alias("resident"),
        *vectors.columns,
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_key, tile_batches in group_batches_by_key(batches, "place"):
            block = (tile_key >> _TILE_BITS) % grid.value.n_blocks
            for stats in _join_tile(tile_batches, grid.value, block, config.threshold):
                yield from stats.rows().to_batches()

    partitioned = replicas.repartition("place").sortWithinPartitions(
        "place", desc("resident")
    )
    return partitioned.mapInArrow(join_partition, LINK_STATS_SCHEMA)


def _fit_grid(
    vectors: DataFrame,
    dim: int,
    n_vectors: int,
    rows_per_cell: int,
    config: CosineDedupConfig,
) -> _Grid:
    """Sample a rotation and bisect block axes round-robin to about `rows_per_cell` rows per cell.

    Randomly rotated coordinates are approximately normal, so the split points are normal quantiles
    around their means.
    """
    n_blocks = math.ceil(dim / config.block_width)
    gaussian = np.random.default_rng(dim).standard_normal(
        (n_blocks * config.block_width, dim)
    )
    max_sq_dist = (2 - 2 * config.threshold) / n_blocks + _TOLERANCE
    base_grid = _Grid(
        _quantize(np.linalg.qr(gaussian).Q.T), config.block_width, max_sq_dist
    )
    n_bisections = max(math.ceil(math.log2(n_vectors / rows_per_cell)), 0)
    if not n_bisections:
        return base_grid

    def sum_coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, dim):
            total = base_grid.points(batch["embedding"]).blocks.sum(axis=0)
            yield pa.record_batch({"total": to_lists(total.reshape(1, -1))})

    totals = vectors.select("embedding").mapInArrow(
        sum_coordinates, "total array<double>"
    )
    totals = sorted(
        totals.select(posexplode("total")).groupBy("pos").sum("col").collect()
    )
    means = np.array([total for _, total in totals]).reshape(n_blocks, -1) / n_vectors
    distribution = NormalDist(
        0, math.sqrt(max(1 - np.square(means).sum(), _TOLERANCE) / means.size)
    )
    splits = []
    for axis in range(min(n_bisections, config.block_width)):
        n_intervals = 2 ** len(range(axis, n_bisections, config.block_width))
        splits.append(means[:, axis, None] + distribution.quantiles(n_intervals))
    return _Grid(base_grid.rotation, config.block_width, max_sq_dist, tuple(splits))


def _replicate_to_cells(
    vectors: DataFrame, grid: Broadcast, max_sq_dist: float, payload_cols: list[str]
) -> DataFrame:
    """Replicate each vector's `payload_cols` to its home cell and later cells within range."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, len(grid.value.rotation)):
            points = grid.value.points(batch["embedding"])
            payload = batch.select(payload_cols)
            for block in range(grid.value.n_blocks):
                rows, cells, is_home = grid.value.cells(points, block, max_sq_dist)
                for start in range(0, len(rows), len(batch)):
                    chunk = slice(start, start + len(batch))
                    columns = [
                        cells[chunk],
                        is_home[chunk],
                        *payload.take(rows[chunk]).columns,
                    ]
                    yield pa.record_batch(columns, ["cell", "resident", *payload_cols])

    schema = StructType().add("cell", "long").add("resident", "boolean")
    schema = StructType([*schema, *vectors.select(payload_cols).schema])
    return vectors.mapInArrow(replicate, schema)


def _join_tile(
    batches: Iterator[pa.RecordBatch], grid: _Grid, block: int, threshold: float
) -> Iterator[LinkStats]:
    """Self-join a tile's `resident` rows, which must come first, then probe them with the rest."""
    build_table = None
    for is_build_side, side_batches in group_batches_by_key(batches, "resident"):
        if is_build_side:
            build_table = pa.Table.from_batches(side_batches)
            build_points = grid.points(build_table["embedding"])
            stats = LinkStats(build_table)
            for left, right in _find_linked_pairs(
                build_points, build_points, block, grid.budget, threshold
            ):
                stats.add(left, right)
            yield stats
        elif build_table is not None:
            for probe_batch in _slice_batches(side_batches, len(grid.rotation)):
                stats = LinkStats(
                    pa.concat_tables([build_table, pa.table(probe_batch)])
                )
                probe_points = grid.points(probe_batch["embedding"])
                for left, right in _find_linked_pairs(
                    probe_points, build_points, block, grid.budget, threshold
                ):
                    stats.add(left + len(build_table), right)
                yield stats


def _find_linked_pairs(
    probe: _Points, build: _Points, block: int, max_sq_dist: float, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the linked pairs whose distance is smallest in this block."""
    chunk_size = max(_ELEMENTS_PER_BATCH // probe.vectors.shape[1], 1)
    block_coords = probe.blocks[:, block], build.blocks[:, block]
    for candidates in _range_join(*block_coords, max_sq_dist, same=probe is build):
        for start in range(0, candidates.shape[1], chunk_size):
            left, right = candidates[:, start : start + chunk_size]
            dot_products = np.einsum(
                "ij,ij->i", probe.vectors[left], build.vectors[right]
            )
            is_linked = (
                dot_products / (probe.norms[left] * build.norms[right]) >= threshold
            )
            left, right = left[is_linked], right[is_linked]
            block_sq_dists = np.square(probe.blocks[left] - build.blocks[right]).sum(
                axis=2
            )
            is_closest_block = block_sq_dists.argmin(axis=1) == block
            yield left[is_closest_block], right[is_closest_block]


def _range_join(
    probe: np.ndarray, build: np.ndarray, max_sq_dist: float, same: bool
) -> Iterator[np.ndarray]:
    """Yield the indices of pairs within the squared distance `max_sq_dist`.

    Set `same` for a self-join to emit each pair only once. Both sides are swept along the last
    axis, which has the fewest grid splits.
    """
    probe_order, build_order = (
        np.argsort(side[:, -1], kind="stable") for side in (probe, build)
    )
    probe, build, radius = (
        probe[probe_order],
        build[build_order],
        math.sqrt(max_sq_dist),
    )
    window_starts = np.searchsorted(build[:, -1], probe[:, -1] - radius)
    window_ends = np.searchsorted(build[:, -1], probe[:, -1] + radius)
    # |x - y|^2 <= max_sq_dist iff (x, 1) . (y, -|y|^2 / 2) >= (|x|^2 - max_sq_dist) / 2.
    augmented_probe = np.c_[probe, np.ones(len(probe))].astype(np.float32)
    augmented_build = (
        np.c_[build, -squared_norms(build) / 2].astype(np.float32).T.copy()
    )
    min_products = ((squared_norms(probe) - max_sq_dist) / 2).astype(np.float32)
    chunk_size = max(_ELEMENTS_PER_BATCH // len(build), 1)
    for start in range(0, len(probe), chunk_size):
        rows = slice(start, start + chunk_size)
        build_start = start if same else window_starts[start]
        in_range = (
            augmented_probe[rows]
            @ augmented_build[:, build_start : window_ends[rows][-1]]
            >= min_products[rows, None]
        )
        left, right = np.divmod(np.flatnonzero(in_range), in_range.shape[1])
        pairs = np.stack([probe_order[start + left], build_order[build_start + right]])
        yield pairs[:, left < right] if same else pairs


def _slice_batches(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    return row_slices(batches, max(_ELEMENTS_PER_BATCH // dim, 1))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
