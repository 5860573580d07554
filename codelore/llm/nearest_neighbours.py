"""Approximate nearest neighbour search by Euclidean distance, with one small-world graph per shard.

The index is a table with one row per shard, containing its ids, vectors and flattened adjacency
arrays. A search runs blocks of queries against the stored shards without shuffling the shards,
then merges the top hits from each.

Rows with a null id or a null, zero or non-finite vector are ignored. Rows are deduplicated by id,
keeping the greatest vector. Only vectors of the same dimension are compared. An empty table
produces an empty index, and an empty index or query table produces no hits.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from codelore.llm.batches import offsets, concat_ranges
from codelore.llm.columns import is_finite_nonzero
from codelore.llm.hashing import mix64
from codelore.llm.small_world import SEED_NODES, build_layers, search_layers
from codelore.operators.materialize import measure, stage
from codelore.operators.matrices import squared_norms, to_lists, to_matrix
from codelore.operators.skew import keep_latest_per_key, skew_lookup_join
from codelore.session import get_shuffle_partitions

_SHARD_SCHEMA = (
    "width int, ids array<long>, copies array<long>, vectors array<double>,"
    " layer_shapes array<long>, neighbours array<int>"
)
_BLOCK_SCHEMA = "width int, query_ids array<long>, queries array<double>"
_QUERIES_PER_BLOCK = 4096
# Memory budget for a shard's vectors, ids and links.
_SHARD_BYTES = 64 << 20
# Applies to shards of up to `SEED_NODES` nodes. Above that, it scales with the cube root of size.
_DEFAULT_BEAM_WIDTH = 192

# Finds a shard's nearest nodes for a query matrix, returning the same format as `search_layers`.
_Searcher = Callable[
    [np.ndarray, list[np.ndarray], np.ndarray], tuple[np.ndarray, np.ndarray]
]


def build_graph_index(
    embeddings: DataFrame,
    shard_rows: int | None = None,
    links: int = 16,
    candidates: int = 64,
) -> DataFrame:
    """Build an index of (vec_id, embedding) rows, materialize it in shared storage and return it.

    Ids are hash-partitioned into shards of about `shard_rows` rows. A search scores a smaller
    fraction of a larger shard, so by default shards grow to 64 MB once every shuffle partition has
    one. Each node selects `links` neighbours from its `candidates` nearest. Identical vectors in a
    shard share a node so that duplicates cannot fill the neighbour lists. The index can be saved to
    Parquet and reloaded for later searches.
    """
    if (shard_rows is not None and shard_rows < 1) or links < 2 or candidates < links:
        raise ValueError(
            "a shard needs a row, and a node two links and as many candidates"
        )

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = to_matrix(shard["embedding"])
        _, first_indices, node_ids = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        permutation = np.argsort(mix64(ids[first_indices]))
        node_ids = np.argsort(permutation)[node_ids]
        vectors = vectors[first_indices[permutation]].astype(np.float64)
        layers = build_layers(vectors, links, candidates)
        return _to_single_row_table(
            vectors.shape[1],
            ids=ids[np.argsort(node_ids, kind="stable")],
            copies=np.bincount(node_ids),
            vectors=vectors,
            layer_shapes=np.array([layer.shape for layer in layers]),
            neighbours=np.concatenate([layer.ravel() for layer in layers]),
        )

    if shard_rows:
        n_shards = col("count") / shard_rows
    else:
        min_shards = col("count") * 8 * (col("width") + links + 3) / _SHARD_BYTES
        n_partitions = lit(get_shuffle_partitions(embeddings.sparkSession))
        n_shards = greatest(min_shards, least(col("count") / SEED_NODES, n_partitions))
    return stage(
        _partition_embeddings(embeddings, n_shards).applyInArrow(
            build_shard, _SHARD_SCHEMA
        )
    )


def search_graph_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = None,
    exclude_self: bool = True,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate `k` nearest neighbours.

    `queries` has the columns (vec_id, embedding). The score is the exact distance, with ties broken
    by the smaller id. A wider `beam` improves recall but takes longer; by default it scales with
    shard size. With `exclude_self`, the row with the same id as the query is excluded.
    """

    def search_graph(vectors: np.ndarray, layers: list[np.ndarray], block: np.ndarray):
        default_beam = round(
            _DEFAULT_BEAM_WIDTH * np.cbrt(max(len(vectors) / SEED_NODES, 1))
        )
        return search_layers(vectors, layers, block, max(beam or default_beam, k + 1))

    return _search(index, queries, k, exclude_self, search_graph)


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int | None = None,
    exclude_self: bool = True,
) -> float:
    """Return distance-based recall@k against a brute-force search, or 1 if there are no queries."""
    hits = search_graph_index(index, queries, k, beam, exclude_self)
    return _recall(hits, _compute_exact_radii(index, queries, k, exclude_self))


def tune_beam_width(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.9,
    exclude_self: bool = True,
) -> int:
    """Return the first beam width, doubling from 2 * `k`, that reaches `recall` on `queries`.

    This always terminates, since a beam as wide as a shard visits all its nodes.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"a recall must lie in (0, 1], not {recall}")
    radii = stage(_compute_exact_radii(index, queries, k, exclude_self))
    beam = 2 * k
    while (
        _recall(search_graph_index(index, queries, k, beam, exclude_self), radii)
        < recall
    ):
        beam *= 2
    return beam


def _compute_exact_radii(
    index: DataFrame, queries: DataFrame, k: int, exclude_self: bool
) -> DataFrame:
    """Compute each query's expected hit count `wanted` and max distance `radius` by brute force."""

    def search_brute_force(vectors: np.ndarray, _: list[np.ndarray], block: np.ndarray):
        nodes = np.empty((len(block), min(k + 1, len(vectors))), np.int64)
        for nearest, query in zip(nodes, block):
            nearest[:] = np.argsort(squared_norms(vectors - query))[: k + 1]
        return nodes, np.square(vectors[nodes] - block[:, None]).sum(axis=2)

    exact_hits = _search(index, queries, k, exclude_self, search_brute_force).groupBy(
        "query_id"
    )
    return exact_hits.agg(F.max("score").alias("radius"), count("*").alias("wanted"))


def _recall(hits: DataFrame, radii: DataFrame) -> float:
    is_within_radius = col("score") <= col("radius") * (1 + 1e-12)
    by_query = radii.join(hits, "query_id", "left").groupBy("query_id", "wanted")
    by_query = by_query.agg(count_if(is_within_radius).alias("found"))
    n_found, n_expected = by_query.agg(F.sum("found"), F.sum("wanted")).first()
    return n_found / n_expected if n_expected else 1.0


def _partition_embeddings(embeddings: DataFrame, n_partitions: Column) -> GroupedData:
    """Hash-partition the valid, deduplicated rows and group them by partition and dimension.

    `n_partitions` is an expression over the dimension `width` and its row `count`.
    """
    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    df = df.where(col("vec_id").isNotNull() & is_finite_nonzero("embedding"))
    df = df.withColumn("width", size("embedding"))
    partition_counts = (
        df.groupBy("width").count().select("width", ceil(n_partitions).alias("n_parts"))
    )
    partition_counts = measure(partition_counts, most=F.max("n_parts"))
    partition_id = pmod(xxhash64("vec_id"), col("n_parts")).cast("int")
    return (
        skew_lookup_join(
            keep_latest_per_key(df, ["vec_id"], ["embedding"]),
            partition_counts,
            ["width"],
        )
        .select("vec_id", "embedding", "width", partition_id.alias("part"))
        .repartitionById(partition_counts.figures["most"] or 1, "part")
        .groupBy("part", "width")
    )


def _to_single_row_table(width: int, **arrays: np.ndarray) -> pa.Table:
    columns = {name: to_lists(values.reshape(1, -1)) for name, values in arrays.items()}
    return pa.table({"width": pa.array([width], pa.int32()), **columns})


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool,
    searcher: _Searcher,
) -> DataFrame:
    def pack_queries(block: pa.Table) -> pa.Table:
        matrix = to_matrix(block["embedding"]).astype(np.float64)
        return _to_single_row_table(
            matrix.shape[1], query_ids=block["vec_id"].to_numpy(), queries=matrix
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                arrays = {
                    name: batch[name][row].values.to_numpy()
                    for name in batch.schema.names
                }
                yield _search_shard(arrays, k, exclude_self, searcher)

    blocks = _partition_embeddings(queries, col("count") / _QUERIES_PER_BLOCK)
    blocks = stage(blocks.applyInArrow(pack_queries, _BLOCK_SCHEMA))
    # The hint creates one task per pair of index partition and query block, without a shuffle.
    shard_block_pairs = index.join(blocks.hint("shuffle_replicate_nl"), "width").drop(
        "width"
    )
    hits = shard_block_pairs.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _search_shard(
    arrays: dict[str, np.ndarray], k: int, exclude_self: bool, searcher: _Searcher
) -> pa.RecordBatch:
    """Search one shard with one query block and expand the top-k candidate nodes to vector ids."""
    query_ids = arrays["query_ids"]
    shapes = arrays["layer_shapes"].reshape(-1, 2)
    flat_layers = np.split(arrays["neighbours"], offsets(shapes.prod(axis=1))[1:-1])
    layers = [flat.reshape(shape) for flat, shape in zip(flat_layers, shapes)]
    vectors = arrays["vectors"].reshape(len(layers[0]), -1)
    nodes, squared_distances = searcher(
        vectors, layers, arrays["queries"].reshape(len(query_ids), -1)
    )

    scores = np.sqrt(squared_distances)
    query_indices, ranks = np.nonzero(
        (nodes >= 0) & (scores <= scores[:, : k + 1][:, -1:])
    )
    hit_nodes = nodes[query_indices, ranks]
    n_ids = np.minimum(arrays["copies"][hit_nodes], k + 1)
    hit_vec_ids = arrays["ids"][
        concat_ranges(offsets(arrays["copies"])[hit_nodes], n_ids)
    ]
    hit_query_ids = np.repeat(query_ids[query_indices], n_ids)
    hit_scores = np.repeat(scores[query_indices, ranks], n_ids)
    hits = pa.record_batch(
        {"query_id": hit_query_ids, "vec_id": hit_vec_ids, "score": hit_scores}
    )
    return hits.filter(hit_query_ids != hit_vec_ids) if exclude_self else hits
