"""Approximate nearest neighbour search, trading some accuracy for less compute or storage.

The cell index is an inverted file (Jégou et al., TPAMI 2011): a query scores only the vectors in
the cells with the nearest centres. `Effort` selects those cells from the query's own distances to
the centres, so its results do not depend on the other queries in the batch.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from codelore.functions.values import ratio
from codelore.operators.cells import Centres, run_lloyd_iteration, seed_centres
from codelore.operators.materialize import materialize, measure
from codelore.operators.matrices import (
    group_indices_by_value,
    to_matrix,
    to_packed,
    vector_widths,
)
from codelore.operators.neighbours import hit_count, nearest
from codelore.operators.skew import build_key_filter, skew_lookup_join


@dataclass(frozen=True)
class Effort:
    """Controls which cells a top-k query probes.

    A query probes its k nearest cells, plus any whose distance is at most (1 + `margin`) times the
    k-th distance (Chen et al., NeurIPS 2021). A query that is similarly close to many centres thus
    probes more cells, up to `breadth` times the square root of the number of cells in the index.
    """

    margin: float = 0.5
    breadth: float = 2.0

    def times(self, factor: float) -> "Effort":
        """Return an `Effort` that probes roughly `factor` times as many cells."""
        return Effort(factor * self.margin, factor * self.breadth)


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: (key, embedding, space, cell) rows and each used cell's centre and radius.

    Cell ids are unique across spaces.
    """

    vectors: DataFrame
    centres: Centres
    key: str = "row_no"


def train_centres(vectors: DataFrame, key: str, cell_factor: float) -> Centres:
    """Train about `cell_factor` * sqrt(n) centres for each space, using all n of its vectors.

    Runs one Lloyd iteration on hash-sampled seeds; with cells this small, more add little recall.
    """
    sizes = vectors.groupBy("space").agg(
        count("*").alias("n"), F.min(key).alias("first")
    )
    key_hash = xxhash64(key)
    is_sampled = key_hash / 2.0**64 + 0.5 < cell_factor / sqrt("n")
    is_first = col(key) == col("first")
    seeds = skew_lookup_join(vectors, measure(sizes), ["space"]).where(
        is_sampled | is_first
    )
    return run_lloyd_iteration(
        vectors, seed_centres(seeds, key_hash, spherical=True)
    ).means


def select_probe_cells(
    queries: DataFrame, centres: Centres, k: int | str, effort: Effort
) -> DataFrame:
    """Add the `cells` that each query probes, nearest first; `k` is a number or a column name."""
    max_k = k
    breadth_limit = math.ceil(effort.breadth * math.sqrt(centres.table.rows))
    if isinstance(k, str):
        measured = measure(queries, most=F.max(col(k).cast("long")))
        queries = measured.df
        max_k = min(measured.figures["most"] or 1, centres.table.rows)
    max_probes = max(breadth_limit, max_k, 1)
    min_probes = greatest(least(hit_count(k), lit(max_probes)), lit(1)).cast("int")
    max_distance = get("nearby.gap", min_probes - 1) * (1 + effort.margin)

    def should_probe(centre: Column, rank: Column) -> Column:
        return (rank < min_probes) | (
            (rank < breadth_limit) & (centre["gap"] <= max_distance)
        )

    cells = F.filter("nearby", should_probe)["cell"]
    return (
        centres.with_nearby(queries, max_probes)
        .withColumn("cells", cells)
        .drop("nearby")
    )


def retrieve_approx(
    queries: DataFrame,
    index: CellIndex,
    query_key: str,
    k: int | str = 3,
    effort: Effort = Effort(),
) -> DataFrame:
    """Find `k` approximate nearest neighbours per query, with exact cosine similarities.

    Queries need embedding and space columns. `k` is a number or a column name. A query gets `k`
    hits if its space has enough items. Only cells probed by at least one query are read. The result
    has the same schema as `neighbours.nearest`.
    """
    active = queries.select(query_key, "embedding", "space", hit_count(k)).where(
        col("k") > 0
    )
    k = k if isinstance(k, int) else "k"
    routed = select_probe_cells(active, index.centres, k, effort)
    routed = materialize(
        routed.select(query_key, "embedding", "k", col("cells").alias("spaces"))
    )
    candidates = build_key_filter(routed.select(explode("spaces").alias("cell")))(
        index.vectors
    )
    items = candidates.withColumn("space", col("cell"))
    return nearest(
        routed, items, query_key, [index.key], k=k, by_space=True, spaces_are_cells=True
    )


def probe_recall_curve(
    queries: DataFrame,
    items: DataFrame,
    centres: Centres,
    query_key: str,
    n_probes: Sequence[int] = (1, 2, 4, 8, 16, 32),
    k: int = 3,
) -> DataFrame:
    """For each n_probe, count the pairs a cell search scores and the true neighbours among them.

    Both inputs have an embedding and the same space as `centres`; items are keyed by row_no. Pair
    counts are derived from cell sizes, without materializing the pairs.
    """
    queries = centres.with_nearby(queries, max(n_probes))
    queries = materialize(
        queries.withColumn("cells", col("nearby.cell")).drop("nearby")
    )
    items = materialize(centres.assign(items))
    probes = queries.select(posexplode("cells").alias("turn", "cell"))
    probes = probes.groupBy("turn", "cell").agg(count("*").alias("visitors"))
    pair_counts = probes.join(items.groupBy("cell").count(), "cell").select(
        (col("turn") + 1).alias("turn"),
        (col("visitors") * col("count")).alias("pairs"),
        lit(0).alias("hits"),
    )
    exact = nearest(queries, items, query_key, ["row_no", "cell"], k=k).join(
        queries, query_key
    )
    probe_rank = nullifzero(array_position("cells", col("cell")))
    counts = pair_counts.union(exact.select(probe_rank, lit(0), lit(1)))

    def build_point(n_probe: int) -> Column:
        pairs, hits = (
            coalesce(F.sum(when(col("turn") <= n_probe, col(name))), lit(0))
            for name in ("pairs", "hits")
        )
        return struct(
            lit(n_probe).cast("long").alias("n_probe"),
            pairs.alias("pairs_scored"),
            hits.alias("hits_found"),
            ratio(hits, F.sum("hits")).alias("recall"),
        )

    return counts.agg(array(*map(build_point, n_probes)).alias("curve")).select(
        inline("curve")
    )


def quantize_vectors(vectors: DataFrame) -> DataFrame:
    """Quantize each valid embedding to one byte per element plus 8 bytes of overhead.

    `neighbours.nearest` can search this format by cosine similarity, with an error of about 0.001.
    """

    @arrow_udf("binary")
    def quantize_batch(embeddings: pa.Array) -> pa.Array:
        result = [None] * len(embeddings)
        for rows in group_indices_by_value(vector_widths(embeddings)).values():
            for row, value in zip(rows, to_packed(to_matrix(embeddings.take(rows)))):
                result[row] = value
        return pa.array(result, pa.binary())

    return vectors.withColumn("embedding", quantize_batch("embedding"))
