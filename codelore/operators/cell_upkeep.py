"""Incremental maintenance of index cells on vector inserts and deletes, without retraining.

New vectors are assigned to the nearest cell, and some outliers seed new cells. Only cells that are
affected by a change or violate a limit are loaded. An oversized cell is split along its principal
axis, and if a space has too many cells, the smallest are merged into their neighbours (following
Xu et al., SOSP 2023). All other cells keep their rows, centres and radii. Duplicate vectors are
always reassigned together.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from codelore.functions.vectors import cosine
from codelore.operators.cells import Centres, compute_spherical_centres, seed_centres
from codelore.operators.materialize import Measured, materialize, measure
from codelore.operators.matrices import squared_norms, to_matrix, unit_rows
from codelore.operators.skew import skew_lookup_join
from codelore.session import limit

# Cosines are rounded to 6 decimals, so radii are padded to cover the rounding error.
_COSINE_STEP = 1e-6
_AXIS_STEPS = 8
# Sentinel larger than any possible cosine distance.
_NO_CENTRE_DISTANCE = 3.0


@dataclass(frozen=True)
class CellLimits:
    """Limits on cell count and size, as multiples of sqrt(n) for a space with n vectors.

    A space starts with about `first_cells` cells and never exceeds `most_cells`. Each cell holds
    at most `most_vectors` distinct vectors.
    """

    first_cells: float = 4
    most_cells: float = 8
    most_vectors: float = 1

    def __post_init__(self) -> None:
        # A split can leave cells only a quarter full, so the cell count limit must allow for that.
        if (
            self.most_cells * self.most_vectors < 4
            or min(self.most_cells, self.most_vectors) < 1
        ):
            raise ValueError(f"{self} leaves too little room for the vectors")


class RebalanceResult(NamedTuple):
    """The rows of all loaded cells with their new `cell`, and the IDs of the loaded cells."""

    members: DataFrame
    opened: DataFrame


def vector_digest() -> Column:
    """Return a hash that identifies duplicate vectors within a space."""
    return xxhash64("space", "embedding").alias("digest")


def describe_cells(members: DataFrame, centres: Measured) -> DataFrame:
    """Return space, cell, centre, radius, row count and distinct vector count per non-empty cell.

    Reuses the `gap` column (distance to the centre) if `members` already has it.
    """
    if "gap" not in members.columns:
        members = skew_lookup_join(members, centres, ["space", "cell"])
        members = members.withColumn("gap", 1 - cosine("embedding", "centre"))
    radius = acos(greatest(1 - F.max("gap") - _COSINE_STEP, lit(-1.0)))
    return skew_lookup_join(
        _sizes(members, radius.alias("radius")), centres, ["space", "cell"]
    )


def assign_new_vectors(
    new_vectors: DataFrame, centres: Centres, limits: CellLimits, epoch: int
) -> DataFrame:
    """Assign each new vector a `cell` and drop `twins_cell` (its stored duplicates' cell, or null).

    New cells are added as a space grows. Their seeds are sampled in proportion to the distance to
    existing centres, as in k-means++, so a new topic gets its own cells instead of being scattered.
    """
    nearest = get("nearby", 0)
    distance = when(
        isnull("twins_cell"), coalesce(nearest["gap"], lit(_NO_CENTRE_DISTANCE))
    ).otherwise(0)
    assignment_cols = {"cell": coalesce("twins_cell", nearest["cell"]), "gap": distance}
    assigned = (
        centres.with_nearby(new_vectors, 1)
        .withColumns(assignment_cols)
        .drop("nearby", "twins_cell")
    )
    assigned = materialize(assigned)

    stored_counts = centres.table.df.select("space", "members")
    combined = assigned.select("space", "gap", "digest").unionByName(
        stored_counts, allowMissingColumns=True
    )
    old_count = zeroifnull(F.sum("members"))
    cells_to_add = limits.first_cells * (
        sqrt(old_count + count("gap")) - sqrt(old_count)
    )
    sampling_aggs = try_divide(cells_to_add, F.sum("gap")).alias("odds"), F.min(
        "digest"
    ).alias("first")
    sample_hash = xxhash64("digest", lit(epoch))
    is_sampled = sample_hash / 2.0**64 + 0.5 < col("gap") * col("odds")
    is_initial_seed = isnull("cell") & (col("digest") == col("first"))
    candidates = skew_lookup_join(
        assigned, measure(combined.groupBy("space").agg(*sampling_aggs)), ["space"]
    )
    seeds = seed_centres(
        candidates.where(is_sampled | is_initial_seed), sample_hash, spherical=True
    )
    if seeds.table.rows:
        cell = when(nearest["gap"] < col("gap"), nearest["cell"]).otherwise(col("cell"))
        assigned = materialize(
            seeds.with_nearby(assigned, 1).withColumn("cell", cell).drop("nearby")
        )
    return assigned.drop("gap")


def rebalance_cells(
    cells: DataFrame,
    new_vectors: DataFrame,
    affected_cells: DataFrame,
    read_retained_vectors: Callable[[DataFrame], DataFrame],
    limits: CellLimits,
    epoch: int,
) -> RebalanceResult:
    """Split and merge cells until all satisfy `limits`.

    `cells` is the state before the change. `new_vectors` carry their initial `cell`, and
    `affected_cells` lists the cells with inserts or deletes. `read_retained_vectors` reads the
    stored vectors that remain in the given cells; the result has their previous cell in `held_in`.
    `epoch` must be unique per call, because it salts new cell IDs to avoid collisions.
    """
    members = new_vectors.withColumn("held_in", lit(None).cast("long"))
    loaded_cells = affected_cells.limit(0)

    def load_cells(to_load: DataFrame) -> None:
        nonlocal members, loaded_cells
        to_load = measure(to_load.select("cell").subtract(loaded_cells))
        if to_load.rows:
            stored = read_retained_vectors(to_load.df).withColumn(
                "held_in", col("cell")
            )
            members, loaded_cells = materialize(
                members.unionByName(stored)
            ), loaded_cells.union(to_load.df)

    load_cells(affected_cells)
    split_round = 0
    while True:
        sizes = _sizes(members)
        sizes = sizes.union(
            cells.join(loaded_cells, "cell", "left_anti").select(*sizes.columns)
        )
        unbalanced = measure(
            _find_cells_to_rebalance(sizes, limits), overfull=count_if("overfull")
        )
        if not unbalanced.rows:
            return RebalanceResult(members, loaded_cells)
        if unbalanced.figures["overfull"]:
            oversized, split_round = unbalanced.where(col("overfull")), split_round + 1
            load_cells(oversized.df)
            members = _split_cells(
                members, oversized, xxhash64(lit(epoch), lit(split_round))
            )
        else:
            load_cells(unbalanced.df)
            members = _merge_cells(
                members, unbalanced.df, cells.join(loaded_cells, "cell", "left_anti")
            )
        members = materialize(members)


def _sizes(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    counts = count("*").alias("members"), count_distinct("digest").alias("vectors")
    return members.groupBy("space", "cell").agg(*counts, *extra_aggs)


def _find_cells_to_rebalance(sizes: DataFrame, limits: CellLimits) -> DataFrame:
    """Return oversized (`overfull`) cells and the smallest cells of spaces over the cell limit."""
    size_window = Window.partitionBy("space").orderBy(desc("members"), "cell")
    sqrt_n = ceil(sqrt(F.sum("members").over(Window.partitionBy("space"))))
    with_limits = sizes.withColumns(
        {
            "room": floor(sqrt_n * limits.most_vectors),
            "surplus": row_number().over(size_window) > sqrt_n * limits.most_cells,
        }
    )
    flagged = with_limits.withColumn("overfull", col("vectors") > col("room"))
    return flagged.where("overfull OR surplus").select(
        "cell", "vectors", "room", "overfull"
    )


def _split_cells(members: DataFrame, oversized: Measured, salt: Column) -> DataFrame:
    """Split each oversized cell in one task; the subcell with the most existing rows keeps the ID.

    If a cell is too large for one task, a hash-based sample is split instead. The remaining
    vectors are then assigned to the subcell with the nearest mean.
    """
    vectors_per_task = limit(members.sparkSession, "tileBytes") / (
        8 * size("embedding")
    )
    sample_modulus = ceil(col("vectors") / greatest(vectors_per_task, lit(8)))
    to_split = skew_lookup_join(members, oversized, ["cell"]).withColumn(
        "one_in", sample_modulus
    )
    is_sampled = pmod(xxhash64("digest", salt), "one_in") == 0
    sample = (
        to_split.where(is_sampled)
        .groupBy("cell", "digest")
        .agg(
            any_value("embedding").alias("embedding"),
            count("held_in").alias("old_rows"),
            F.max(col("room") / col("one_in")).alias("room"),
        )
    )
    subcells = sample.groupBy("cell").applyInArrow(
        _partition_cell, "cell long, digest long, part long"
    )
    labelled = skew_lookup_join(
        to_split.select(*members.columns), subcells, ["cell", "digest"], "left"
    )
    new_cell_id = when(col("part") == 0, col("cell")).otherwise(
        xxhash64("cell", "part", salt)
    )
    # Treat each original cell as a separate space, so its vectors only match its own subcells.
    scoped_cols = {"own_space": col("space"), "space": col("cell"), "cell": new_cell_id}
    labelled = measure(labelled.withColumns(scoped_cols), placed=count("part"))
    assigned = labelled.df.where(isnotnull("part"))
    if labelled.figures["placed"] < labelled.rows:
        means = Centres(measure(compute_spherical_centres(assigned)), spherical=True)
        unsampled = means.assign(labelled.df.where(isnull("part")))
        assigned = assigned.unionByName(
            unsampled.withColumn("cell", coalesce("cell", "space"))
        )
    split_members = assigned.withColumn("space", col("own_space")).select(
        *members.columns
    )
    return skew_lookup_join(members, oversized, ["cell"], "left_anti").unionByName(
        split_members
    )


def _merge_cells(
    members: DataFrame, surplus_cells: DataFrame, unloaded_cells: DataFrame
) -> DataFrame:
    """Reassign each vector in the surplus cells to the nearest remaining cell."""
    retained = members.join(surplus_cells, "cell", "left_anti")
    centres = compute_spherical_centres(retained).union(
        unloaded_cells.select("space", "cell", "centre")
    )
    to_reassign = members.join(surplus_cells, "cell", "left_semi")
    return retained.unionByName(
        Centres(measure(centres), spherical=True).assign(to_reassign)
    )


def _partition_cell(cell: pa.Table) -> pa.Table:
    """Repeatedly bisect a cell's distinct vectors until no `part` exceeds the capacity (`room`)."""
    cell = cell.sort_by("digest")
    points = unit_rows(to_matrix(cell["embedding"]))
    stored_counts = cell["old_rows"].to_numpy()
    capacity = max(cell["room"][0].as_py(), 1)
    pending, subcells = [np.arange(len(cell))], []
    while pending:
        indices = pending.pop()
        if len(indices) <= capacity:
            subcells.append(indices)
        else:
            pending += [indices[side] for side in _bisect_points(points[indices])]
    labels = np.empty(len(cell), np.int64)
    for label, indices in enumerate(
        sorted(subcells, key=lambda indices: -stored_counts[indices].sum())
    ):
        labels[indices] = label
    return cell.select(["cell", "digest"]).append_column("part", pa.array(labels))


def _bisect_points(points: np.ndarray) -> list[np.ndarray]:
    """Split on the principal axis to maximize between-group scatter, with at least 25% per side."""
    centred = points - points.mean(axis=0)
    axis = centred[squared_norms(centred).argmax()]
    for _ in range(_AXIS_STEPS):
        axis = np.sign(centred @ axis) @ centred
    projections = centred @ axis
    order = np.argsort(projections, kind="stable")
    left_sizes = np.arange(1, len(points))
    right_sizes = len(points) - left_sizes
    scatter_between = np.cumsum(projections[order])[:-1] ** 2 / (
        left_sizes * right_sizes
    )
    is_balanced = 4 * np.minimum(left_sizes, right_sizes) >= len(points)
    return np.split(order, [np.where(is_balanced, scatter_between, -1).argmax() + 1])
