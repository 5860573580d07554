"""Clustering of vectors into cells with Lloyd's k-means.

Spark ML's KMeans does not accept initial centres and fits one model at a time. Here one iteration
covers all embedders: each task pre-aggregates its vectors per cell, and only those partial
aggregates are shuffled. The centres table can be any size; it is broadcast in shards of at most
`centreBytes`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    get,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
)

from codelore.functions.vectors import cosine, is_zero, squared_distance
from codelore.operators.materialize import Measured, materialize, measure, portions
from codelore.operators.matrices import (
    group_indices_by_value,
    squared_norms,
    to_lists,
    to_matrix,
    unit_rows,
)
from codelore.operators.running import compute_global_offsets
from codelore.operators.skew import skew_lookup_join
from codelore.session import limit

# Reaching this many iterations means rounding errors are causing an oscillation.
_HOPELESS_PASSES = 1000
_SCORES_PER_BATCH = 1 << 18
_MIN_POINTS_PER_BATCH = 8

_NEAREST_CELLS_TYPE = pa.list_(pa.struct({"gap": pa.float64(), "cell": pa.int64()}))


@dataclass(frozen=True)
class Centres:
    """Cluster centres, stored as a `Measured` table of space, cell and centre.

    For spherical centres, `gap` is the cosine distance, rounded to 6 decimals to match search.
    Otherwise it is the squared Euclidean distance. Ties are broken by the lowest cell ID.
    """

    table: Measured
    spherical: bool

    def with_nearby(self, df: DataFrame, count: int) -> DataFrame:
        """Add `nearby`: distance and cell of the `count` nearest centres in each row's space."""
        num_shards = math.ceil(self.table.size / limit(df.sparkSession, "centreBytes"))
        if num_shards <= 1:
            return df.withColumn("nearby", self._nearest_of(self._all_at_once, count))
        df = df.withColumn("nearby", array())
        for shard in portions(self.table.df, ["space", "cell"], num_shards):
            broadcast_centres = self._share(shard)
            merged = sort_array(
                concat("nearby", self._nearest_of(broadcast_centres, count))
            )
            df = materialize(df.withColumn("nearby", F.slice(merged, 1, count)))
            broadcast_centres.destroy()
        return df

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the `cell` of each row's nearest centre; null if its space has none."""
        cell = get("nearby.cell", 0)
        return self.with_nearby(vectors, 1).withColumn("cell", cell).drop("nearby")

    @cached_property
    def _all_at_once(self) -> Broadcast:
        return self._share(self.table.df)

    def _share(self, shard: DataFrame) -> Broadcast:
        """Broadcast the cell IDs and the centre matrix of each space."""
        table = shard.select("space", "cell", "centre").toArrow().sort_by("cell")
        cells = table["cell"].to_numpy()
        centres = table["centre"]
        by_space = {
            space: (
                cells[indices],
                _to_point_matrix(centres.take(indices), self.spherical),
            )
            for space, indices in group_indices_by_value(
                table["space"].to_numpy()
            ).items()
        }
        return shard.sparkSession.sparkContext.broadcast(by_space)

    def _nearest_of(self, broadcast_centres: Broadcast, count: int) -> Column:
        spherical = self.spherical

        @arrow_udf("array<struct<gap: double, cell: long>>")
        def nearest_centres(spaces: pa.Array, vectors: pa.Array) -> pa.Array:
            row_indices = [np.empty(0, np.int64)]
            results = [pa.array([], _NEAREST_CELLS_TYPE)]
            for space, indices in group_indices_by_value(spaces.to_numpy()).items():
                row_indices.append(indices)
                if space in broadcast_centres.value:
                    points = _to_point_matrix(vectors.take(indices), spherical)
                    results += _find_nearest_cells(
                        points, *broadcast_centres.value[space], spherical, count
                    )
                else:
                    results.append(pa.array([[]] * len(indices), _NEAREST_CELLS_TYPE))
            return pa.concat_arrays(results).take(
                np.argsort(np.concatenate(row_indices))
            )

        return nearest_centres("space", "embedding")


class LloydResult(NamedTuple):
    """The result of one Lloyd iteration: updated cell means and convergence metrics."""

    means: Centres
    vectors: int
    moved: int
    distance_to_centres: float
    distance_to_means: float


def seed_centres(seeds: DataFrame, cell: Column | str, spherical: bool) -> Centres:
    """Build initial centres from seeds, with IDs from `cell`. Duplicates keep the lowest ID."""
    with_ids = seeds.select("space", cell, "embedding").toDF("space", "cell", "centre")
    deduplicated = with_ids.groupBy("space", "centre").agg(F.min("cell").alias("cell"))
    return Centres(measure(deduplicated), spherical)


def run_lloyd_iteration(
    vectors: DataFrame, centres: Centres, previous: Centres | None = None
) -> LloydResult:
    """Assign each vector to its nearest cell and recompute the means, dropping empty cells.

    `moved` counts the vectors that the `previous` centres assigned to a different cell.
    """
    spherical = centres.spherical

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in group_indices_by_value(batch["space"].to_numpy()).values():
                yield _cell_sums(batch.take(indices).sort_by("cell"), spherical)

    assigned = centres.with_nearby(previous.assign(vectors) if previous else vectors, 1)
    assigned = assigned.withColumn("own", col("nearby")[0])
    is_reassigned = col("cell") != col("own.cell") if previous else lit(False)
    partial_aggs = assigned.select(
        "space", "embedding", "own.*", is_reassigned.alias("moved")
    ).mapInArrow(
        aggregate_batches,
        "space long, cell long, members long, moved long, gap double, scatter double,"
        " mean array<double>",
    )
    # Scatter between the partial means is their weighted variance times the degrees of freedom.
    weight = col("members").cast("double")
    mean = array_to_vector("mean")
    variances = vector_to_array(Summarizer.variance(mean, weight))
    degrees_of_freedom = F.sum(weight) - F.sum(weight * weight) / F.sum(weight)
    scatter_between = (
        aggregate(variances, lit(0.0), lambda acc, x: acc + x) * degrees_of_freedom
    )
    cells = partial_aggs.groupBy("space", "cell").agg(
        vector_to_array(Summarizer.mean(mean, weight)).alias("centre"),
        *(F.sum(name).alias(name) for name in ("members", "moved", "gap")),
        (F.sum("scatter") + scatter_between).alias("scatter"),
    )
    metric_names = ("members", "moved", "gap", "scatter")
    cells = measure(cells, **{name: F.sum(name) for name in metric_names})
    means = Centres(cells.select("space", "cell", "centre"), spherical)
    return LloydResult(means, *(cells.figures[name] or 0 for name in metric_names))


def compute_spherical_centres(members: DataFrame) -> DataFrame:
    """Return space, cell and centre, the mean of each cell's L2-normalized vectors."""

    def compute_partial_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in group_indices_by_value(batch["space"].to_numpy()).values():
                cell_stats = _cell_sums(
                    batch.take(indices).sort_by("cell"), spherical=True
                )
                yield cell_stats.select(["space", "cell", "members", "mean"])

    placeholder_cols = lit(0.0).alias("gap"), lit(False).alias("moved")
    partial_means = members.select(
        "space", "cell", "embedding", *placeholder_cols
    ).mapInArrow(
        compute_partial_means, "space long, cell long, members long, mean array<double>"
    )
    mean = Summarizer.mean(array_to_vector("mean"), col("members").cast("double"))
    return partial_means.groupBy("space", "cell").agg(
        vector_to_array(mean).alias("centre")
    )


def sample_evenly_spaced_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Return every ceil(sqrt(n))-th of n vectors in key order, starting with the first.

    `turn` is the zero-based index within the sample.
    """
    keys = compute_global_offsets(vectors.select(key), {"place": lit(1)}, [key])
    stride = math.isqrt(max(keys.rows, 1) - 1) + 1
    sample_index = (col("place") / stride).cast("long").alias("turn")
    sampled_keys = keys.df.where(col("place") % stride == 0).select(key, sample_index)
    return skew_lookup_join(
        vectors, keys._replace(df=sampled_keys, size=keys.size // stride + 1), [key]
    )


def fit_kmeans_cells(
    vectors: DataFrame, key: str, tolerance: float = 0.009
) -> tuple[DataFrame, DataFrame]:
    """Cluster n vectors from one embedder into about sqrt(n) cells by Euclidean distance.

    Iterates until the relative decrease in total squared distance would be below `tolerance`.
    Returns the vectors with cell and squared distance to its mean, and each cell's mean as centre.
    """

    def has_converged(current: LloydResult, next_result: LloydResult) -> bool:
        return (
            next_result.distance_to_centres
            >= (1 - tolerance) * current.distance_to_means
        )

    vectors = materialize(vectors)
    seeds = seed_centres(
        sample_evenly_spaced_vectors(vectors, key), "turn", spherical=False
    )
    assigned, centres = _settle(vectors, seeds, has_converged)
    distance = squared_distance("embedding", "centre")
    return assigned.withColumn("distance", distance).drop("centre"), centres


def find_topics(
    vectors: DataFrame, key: str, num_topics: int = 20, tolerance: float = 0.03
) -> tuple[DataFrame, DataFrame]:
    """Cluster the non-zero vectors from one embedder into topics with spherical k-means.

    Iterates until the fraction of vectors that would change topic is at most `tolerance`. Returns
    the assignments (key, topic, similarity to the centre, and is_example, which flags each topic's
    most representative vector) and the topic centres.
    """

    def has_converged(_: LloydResult, next_result: LloydResult) -> bool:
        return next_result.moved <= tolerance * next_result.vectors

    vectors = materialize(vectors.where(~is_zero("embedding")))
    topic_id = row_number().over(Window.orderBy(key)).cast("long") - 1
    seeds = seed_centres(
        vectors.orderBy(key).limit(num_topics), topic_id, spherical=True
    )
    assigned, centres = _settle(vectors, seeds, has_converged)
    similarity = cosine("embedding", "centre").alias("similarity")
    scored = materialize(assigned.select(key, col("cell").alias("topic"), similarity))
    example_key = min_by(key, struct(-col("similarity"), key)).alias("example")
    with_examples = scored.join(
        broadcast(scored.groupBy("topic").agg(example_key)), "topic"
    )
    is_example = (col(key) == col("example")).alias("is_example")
    return (
        with_examples.select(key, "topic", "similarity", is_example),
        centres.withColumnRenamed("cell", "topic"),
    )


def _settle(
    vectors: DataFrame,
    centres: Centres,
    has_converged: Callable[[LloydResult, LloydResult], bool],
) -> tuple[DataFrame, DataFrame]:
    """Iterate until convergence; return the vectors with cell and centre, and the centres."""
    current = run_lloyd_iteration(vectors, centres)
    for _ in range(_HOPELESS_PASSES):
        next_result = run_lloyd_iteration(
            vectors, current.means, centres if centres.spherical else None
        )
        if has_converged(current, next_result):
            means = current.means.table
            return (
                skew_lookup_join(centres.assign(vectors), means, ["space", "cell"]),
                means.df,
            )
        centres, current = current.means, next_result
    raise RuntimeError(f"the cells have not settled in {_HOPELESS_PASSES} passes")


def _to_point_matrix(
    vectors: pa.Array | pa.ChunkedArray, spherical: bool
) -> np.ndarray:
    matrix = to_matrix(vectors)
    return unit_rows(matrix) if spherical else matrix.astype(np.float64)


def _find_nearest_cells(
    points: np.ndarray,
    cells: np.ndarray,
    centres: np.ndarray,
    spherical: bool,
    count: int,
) -> Iterator[pa.Array]:
    """Yield the distances and cell IDs of each point's `count` nearest centres, in batches."""
    count = min(count, len(centres))
    batch_size = max(_MIN_POINTS_PER_BATCH, _SCORES_PER_BATCH // len(centres))
    # Cosines are scaled by 1e6 and rounded; a fractional penalty by row index then breaks ties.
    penalty = (
        np.arange(len(centres)) / len(centres)
        if spherical
        else squared_norms(centres) / 2
    )
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        scores = np.rint((1e6 * batch) @ centres.T) if spherical else batch @ centres.T
        scores -= penalty
        if count == 1:
            top_k = scores.argmax(axis=1)[:, None]
        else:
            top_k = np.argpartition(scores, -count, axis=1)[:, -count:]
            top_k = np.take_along_axis(
                top_k, np.argsort(-np.take_along_axis(scores, top_k, 1)), 1
            )
        if spherical:
            distances = 1 - np.ceil(np.take_along_axis(scores, top_k, 1)) / 1e6
        else:
            distances = np.column_stack(
                [squared_norms(batch - centres[indices]) for indices in top_k.T]
            )
        nearest = pa.StructArray.from_arrays(
            [distances.ravel(), cells[top_k].ravel()], ["gap", "cell"]
        )
        yield pa.FixedSizeListArray.from_arrays(nearest, count).cast(
            _NEAREST_CELLS_TYPE
        )


def _cell_sums(placed: pa.RecordBatch, spherical: bool) -> pa.RecordBatch:
    """Aggregate vectors to one row per cell. The batch must hold one space, sorted by cell."""
    points = _to_point_matrix(placed["embedding"], spherical)
    _, starts, counts = np.unique(placed["cell"], return_index=True, return_counts=True)
    means = np.add.reduceat(points, starts) / counts[:, None]
    return pa.record_batch(
        {
            "space": placed["space"].take(starts),
            "cell": placed["cell"].take(starts),
            "members": counts,
            "moved": np.add.reduceat(
                np.asarray(placed["moved"]), starts, dtype=np.int64
            ),
            "gap": np.add.reduceat(placed["gap"].to_numpy(), starts),
            "scatter": np.add.reduceat(
                squared_norms(points - means.repeat(counts, 0)), starts
            ),
            "mean": to_lists(means),
        }
    )
