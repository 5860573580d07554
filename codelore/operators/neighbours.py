"""The k-nearest-neighbour join used by all searches.

Query-item pairs are never materialized as rows: each task scores a block of queries against a split
of items, both of bounded size, and emits only the top k per query. A single query block is
broadcast. Multiple blocks are staged to storage and each task reads its own block and split, which
bypasses the driver and avoids shuffling items. Both sides are shuffled, into tiles, only when many
queries each probe a few small cells.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import batched, chain
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    dense_rank,
    desc,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sequence,
    size,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from codelore.operators.materialize import (
    Measured,
    materialize,
    measure,
    measure_staged,
    stage,
    stage_all,
)
from codelore.operators.matrices import (
    ArrowRows,
    downcast_embeddings,
    group_indices_by_value,
    to_ragged_lists,
)
from codelore.operators.running import compute_global_offsets, with_offsets
from codelore.operators.scoring import (
    METRICS,
    sort_item_batches,
    sort_item_batch,
    best_matches,
)
from codelore.operators.skew import skew_lookup_join
from codelore.session import changed_setting, limit, limit_arrow_batch_bytes

_QUERIES_PER_BLOCK = 1 << 15
# Blocks larger than this are compressed before being collected to the driver.
_UNCOMPRESSED_BLOCK_BYTES = 1 << 20
_TILES_PER_SPLIT = 2
# Queries are processed in waves to cap the number of candidates on disk at any one time.
_CANDIDATES_PER_WAVE = 1 << 27
_ITEMS_PER_BLOCK = 1 << 16
_ITEM_KEY_BYTES = 64
_TILES_PER_CORE = 4
_MAX_TILE_TASKS = 200_000
_MAX_TIMESTAMP = 2**63 - 1
_BLOCK_WRITE_OPTIONS = {
    # Serialized batches are multi-megabyte rows, and Parquet I/O buffers a whole row group.
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 2,
    # Otherwise Spark runs a union of single partitions as one task.
    "spark.sql.unionOutputPartitioning": "false",
}

Kernel = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def nearest(
    queries: DataFrame,
    items: DataFrame,
    query_key: str,
    item_key: Sequence[str] = ("row_no",),
    *,
    k: int | str = 3,
    columns: Sequence[str] = (),
    metrics: Sequence[str] = ("cosine",),
    by_space: bool = False,
    by_time: bool = False,
    spaces_are_cells: bool = False,
    spaces_overlap: bool = False,
) -> DataFrame:
    """Find the exact top `k` items for each query, among items of the same embedding dimension.

    Both sides must have a unique, non-null key and a valid vector in `embedding`. `k` is a number
    or the name of a query column. Scores are cosine similarity, dot product ("dot") or negative
    Euclidean distance ("l2"), rounded to 6 decimals; ties are broken by ascending item key.

    With `by_space`, a query matches only items whose bigint `space` is among its distinct `spaces`.
    With `by_time`, it matches only items with `valid_from <= as_of < valid_to`, where a null bound
    is open-ended. `spaces_are_cells` hints that each query probes a small fraction of the items,
    and affects only the plan. With `spaces_overlap`, an item has one row for each of its spaces
    but is still returned at most once per query.

    Returns the query key, metric, hit_rank (1-based), the item key, score and the item `columns`.
    """
    if not set(metrics) <= set(METRICS):
        raise ValueError(f"metrics must be among {METRICS}, not {metrics}")
    prepared_queries = _prepare_queries(queries, query_key, k, by_space, by_time)
    is_sparse = isinstance(prepared_queries.schema["embedding"].dataType, StructType)
    width = col("embedding.width") if is_sparse else size("embedding")
    measured_queries = measure(
        prepared_queries, most=F.max("k"), k=avg("k"), width=avg(width)
    )
    prepared_items = _prepare_items(items, item_key, by_space, by_time)

    schema = candidate_schema(prepared_queries, items, item_key)
    item_options = {"item_key": list(item_key), "spaces_overlap": spaces_overlap}
    kernel = partial(best_matches, metrics=list(metrics), **item_options)
    top_k = partial(
        best_candidates, most=measured_queries.figures["most"] or 1, **item_options
    )
    with limit_arrow_batch_bytes(items.sparkSession), ExitStack() as conf_stack:
        if not measured_queries.rows:
            hits = top_k(items.sparkSession.createDataFrame([], schema).limit(0))
        elif measured_queries.small and measured_queries.rows <= _QUERIES_PER_BLOCK:
            hits = top_k(
                _search_by_broadcast(prepared_items, measured_queries, kernel, schema)
            )
        elif spaces_are_cells:
            hits = top_k(
                _search_by_tiles(
                    measured_queries, prepared_items, item_key, kernel, schema
                )
            )
        else:
            for name, value in _BLOCK_WRITE_OPTIONS.items():
                conf_stack.enter_context(
                    changed_setting(items.sparkSession, name, value)
                )
            waves = _search_by_blocks(
                measured_queries, prepared_items, item_key, len(metrics), kernel, schema
            )
            hits = stage_all(map(top_k, waves))
        query_key_col = col("query").alias(query_key)
        hits = measure(
            hits.select(query_key_col, "metric", "hit_rank", *item_key, "score")
        )
    return with_item_columns(hits, items, item_key, columns)


def hit_count(k: int | str) -> Column:
    """Return the requested hits per query as column `k`, given a number or a column name.

    A query whose own count is null or below 1 gets no hits.
    """
    if isinstance(k, int) and k < 1:
        raise ValueError(f"the number of hits must be at least 1, not {k}")
    return (lit(k) if isinstance(k, int) else col(k)).cast("long").alias("k")


def with_item_columns(
    hits: Measured, items: DataFrame, item_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Join item columns onto the final hits, keeping wide text columns out of the search."""
    extra_columns = [name for name in dict.fromkeys(columns) if name not in item_key]
    if not extra_columns:
        return hits.df
    details = items.select(*item_key, *extra_columns)
    return skew_lookup_join(hits, details, item_key).select(
        *hits.df.columns, *extra_columns
    )


def candidate_schema(
    queries: DataFrame, items: DataFrame, item_key: Sequence[str]
) -> StructType:
    """Return the output schema of `scoring.best_matches` for queries keyed by `query`."""
    score_fields = (
        StructType().add("k", "long").add("metric", "string").add("score", "double")
    )
    key_fields = [items.schema[name] for name in item_key]
    return StructType(
        [queries.schema["query"], *score_fields, *key_fields]
    ).toNullable()


def best_candidates(
    candidates: DataFrame,
    item_key: Sequence[str],
    most: int,
    spaces_overlap: bool = False,
) -> DataFrame:
    """Keep each query's top k candidates across tasks and add hit_rank; `most` is the maximum k."""
    group_keys = ["query", "metric"]
    order = [desc("score"), *item_key]
    rank = col("hit_rank")
    if most > limit(candidates.sparkSession, "hotKeyRows"):
        candidates = stage(candidates.distinct() if spaces_overlap else candidates)
        ranked = with_offsets(candidates, {"hit_rank": lit(1)}, order, group_keys)
        return ranked.withColumn("hit_rank", rank + 1).where(rank <= col("k"))
    rank_function = dense_rank() if spaces_overlap else row_number()
    rank_expr = rank_function.over(Window.partitionBy(*group_keys).orderBy(*order))
    # The constant bound lets Spark drop lower-ranked rows before the shuffle.
    hits = candidates.withColumn("hit_rank", rank_expr).where(
        (rank <= most) & (rank <= col("k"))
    )
    return (hits.distinct() if spaces_overlap else hits).withColumn(
        "hit_rank", rank.cast("long")
    )


def _prepare_queries(
    queries: DataFrame, key: str, k: int | str, by_space: bool, by_time: bool
) -> DataFrame:
    """Project the queries to the columns that `scoring.best_matches` expects."""
    columns = [
        col(key).alias("query"),
        col("embedding"),
        hit_count(k),
        col("spaces") if by_space else array(lit(0).cast("long")).alias("spaces"),
    ]
    if by_time:
        columns.append(unix_micros("as_of").alias("as_of"))
    return queries.select(*columns).where(col("k") > 0)


def _prepare_items(
    items: DataFrame, key: Sequence[str], by_space: bool, by_time: bool
) -> DataFrame:
    """Project the items to the columns that `scoring.best_matches` expects."""
    columns = [
        *key,
        "embedding",
        "space" if by_space else lit(0).cast("long").alias("space"),
    ]
    if by_time:
        columns.append(
            nvl(unix_micros("valid_from"), lit(-_MAX_TIMESTAMP)).alias("valid_from")
        )
        columns.append(
            nvl(unix_micros("valid_to"), lit(_MAX_TIMESTAMP)).alias("valid_to")
        )
    return items.select(*columns)


def _serialize_arrow(rows: ArrowRows, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_arrow(value: pa.Scalar) -> pa.RecordBatchReader:
    return pa.ipc.open_stream(
        value.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )


def _search_by_broadcast(
    items: DataFrame, measured_queries: Measured, kernel: Kernel, schema: StructType
) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"queries": [_serialize_arrow(batch, "zstd")]})

    if measured_queries.size <= _UNCOMPRESSED_BLOCK_BYTES:
        block = measured_queries.df.toArrow()
    else:
        payloads = measured_queries.df.mapInArrow(compress, "queries binary").toArrow()[
            "queries"
        ]
        block = pa.concat_tables(
            _deserialize_arrow(payload).read_all() for payload in payloads
        )
    broadcast_queries = items.sparkSession.sparkContext.broadcast(
        downcast_embeddings(block)
    )
    return items.mapInArrow(
        lambda batches: kernel(broadcast_queries.value, batches), schema
    )


def _search_by_blocks(
    measured_queries: Measured,
    items: DataFrame,
    item_key: Sequence[str],
    n_metrics: int,
    kernel: Kernel,
    schema: StructType,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of candidates for each wave of queries.

    Each task reads one file holding a query block in a single row, and one split of the item files.
    """
    spark = items.sparkSession
    max_k = measured_queries.figures["most"]
    n_searches = measured_queries.rows * n_metrics

    def serialize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sort_item_batches(batches, item_key, max_k):
            yield pa.record_batch(
                {"items": [_serialize_arrow(batch)], "count": [len(batch)]}
            )

    def serialize_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if tables := [pa.table(downcast_embeddings(batch)) for batch in batches]:
            block = pa.concat_tables(tables, promote_options="permissive")
            yield pa.record_batch(
                {"queries": [_serialize_arrow(block.combine_chunks())]}
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        buffered = []
        for block, item_payload in rows:
            if block.is_valid:
                readers = map(
                    _deserialize_arrow,
                    chain(buffered, (payload for _, payload in rows)),
                )
                yield from kernel(
                    _deserialize_arrow(block).read_all(), chain.from_iterable(readers)
                )
            else:
                buffered.append(item_payload)

    def read_files(files: Sequence[str]) -> DataFrame:
        return spark.read.schema("queries binary, items binary").parquet(
            *map(unquote, files)
        )

    serialized_items = items.mapInArrow(serialize_items, "items binary, count long")
    serialized_items = measure_staged(serialized_items, n=F.sum("count"))
    tile_bytes = limit(spark, "tileBytes")
    cores = spark.sparkContext.defaultParallelism
    item_files = serialized_items.df.inputFiles()
    target_splits = math.ceil(serialized_items.size / (_TILES_PER_SPLIT * tile_bytes))
    n_splits = max(1, min(target_splits, len(item_files)))
    item_splits = [
        read_files(item_files[offset::n_splits]) for offset in range(n_splits)
    ]

    min_blocks = math.ceil(
        max(measured_queries.size / tile_bytes, n_searches / _QUERIES_PER_BLOCK)
    )
    # Tasks have similar runtimes, so round the task count up towards a multiple of the core count.
    n_blocks = math.ceil(min_blocks * n_splits / cores) * cores // n_splits
    partitioned = measured_queries.df.repartitionById(
        n_blocks, pmod(xxhash64("query"), n_blocks).cast("int")
    )
    block_files = stage(
        partitioned.mapInArrow(serialize_queries, "queries binary")
    ).inputFiles()

    candidates_per_block = (
        n_searches
        / n_blocks
        * min(
            measured_queries.figures["k"] * n_splits, serialized_items.figures["n"] or 1
        )
    )
    blocks_per_wave = min(
        int(_CANDIDATES_PER_WAVE / candidates_per_block),
        _TILES_PER_CORE * cores // n_splits,
    )
    for wave in batched(
        (read_files([file]) for file in block_files), max(blocks_per_wave, 1)
    ):
        task_inputs = (
            block.union(split).coalesce(1) for block in wave for split in item_splits
        )
        yield reduce(lambda acc, df: acc.union(df), task_inputs).mapInArrow(
            search_partition, schema
        )


def _search_by_tiles(
    measured_queries: Measured,
    items: DataFrame,
    item_key: Sequence[str],
    kernel: Kernel,
    schema: StructType,
) -> DataFrame:
    """Search cogrouped tiles, each an item block and one stripe (hash bucket) of its queries."""
    spark = items.sparkSession
    blocks, bounds = _partition_into_blocks(measured_queries, items, item_key)
    routed = measured_queries.df.select(
        *measured_queries.df.drop("spaces").columns, inline(_route_to_blocks(bounds))
    )
    query_counts = measure(routed.groupBy("block").count(), routes=F.sum("count"))

    max_stripe_rows = min(
        limit(spark, "tileBytes") * measured_queries.rows // measured_queries.size,
        _QUERIES_PER_BLOCK,
    )
    target_tiles = _TILES_PER_CORE * spark.sparkContext.defaultParallelism
    stripe_rows = max(
        1, min(max_stripe_rows, (query_counts.figures["routes"] or 0) // target_tiles)
    )
    stripes = query_counts.df.select(
        "block", ceil(col("count") / stripe_rows).alias("stripes")
    )
    stripes = measure(stripes, tiles=F.sum("stripes"))
    tile_offsets = compute_global_offsets(
        stripes.df, {"first_tile": col("stripes")}, ["block"]
    )
    n_tasks = min(stripes.figures["tiles"] or 1, _MAX_TILE_TASKS)

    def group_by_tile(df: DataFrame, stripe: Column) -> GroupedData:
        tile = col("first_tile") + col("stripe")
        return (
            skew_lookup_join(df, tile_offsets, ["block"])
            .withColumn("stripe", stripe)
            .select(
                *df.columns,
                tile.alias("tile"),
                (tile % n_tasks).cast("int").alias("task"),
            )
            .repartitionById(n_tasks, "task")
            .groupBy("task", "tile")
        )

    arrow_schema = to_arrow_schema(schema)

    def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        matches = kernel(
            queries, chain.from_iterable(map(_deserialize_arrow, block["items"]))
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in matches], arrow_schema
        )

    query_tiles = group_by_tile(routed, pmod(xxhash64("query"), "stripes"))
    item_tiles = group_by_tile(blocks, explode(sequence(lit(0), col("stripes") - 1)))
    return query_tiles.cogroup(item_tiles).applyInArrow(search_tile, schema)


def _partition_into_blocks(
    measured_queries: Measured, items: DataFrame, item_key: Sequence[str]
) -> tuple[DataFrame, pa.Table]:
    """Return compressed batches of `items` by `block`, and each block's `low` and `high` space.

    Adjacent spaces share a block because they are often queried together. A large space is split
    across several blocks, so that every block fits in one task.
    """
    max_k = measured_queries.figures["most"]

    def serialize_by_space(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sorted_batch in sort_item_batch(batch, item_key, max_k):
                spaces = group_indices_by_value(sorted_batch["space"].to_numpy())
                slices = [
                    sorted_batch.slice(indices[0], len(indices))
                    for indices in spaces.values()
                ]
                counts = [len(s) for s in slices]
                payloads = [_serialize_arrow(s, "zstd") for s in slices]
                yield pa.record_batch(
                    {"space": list(spaces), "count": counts, "items": payloads}
                )

    serialized_items = items.mapInArrow(
        serialize_by_space, "space long, count long, items binary"
    )
    serialized_items = materialize(
        serialized_items.withColumn("bundle", monotonically_increasing_id())
    )
    item_bytes = 4 * measured_queries.figures["width"] + _ITEM_KEY_BYTES
    items_per_tile = math.ceil(limit(items.sparkSession, "tileBytes") / item_bytes)
    block_id = floor(col("before") / min(items_per_tile, _ITEMS_PER_BLOCK))
    offsets = compute_global_offsets(
        serialized_items.drop("items"), {"before": col("count")}, ["space", "bundle"]
    )
    offsets = offsets._replace(df=offsets.df.withColumn("block", block_id))
    bound_aggs = F.min("space").alias("low"), F.max("space").alias("high")
    bounds = offsets.df.groupBy("block").agg(*bound_aggs).toArrow().sort_by("block")
    assigned_items = skew_lookup_join(
        serialized_items, offsets.select("bundle", "block"), ["bundle"]
    )
    return assigned_items.select("block", "items"), bounds


def _route_to_blocks(bounds: pa.Table) -> Column:
    """Map each query to the blocks whose range covers any of its `spaces`, with those spaces."""
    blocks, lows, highs = (bounds[name].to_numpy() for name in ("block", "low", "high"))

    @arrow_udf("array<struct<block: long, spaces: array<long>>>")
    def compute_routes(space_lists: pa.Array) -> pa.Array:
        spaces = space_lists.flatten().to_numpy()
        query_indices = space_lists.value_parent_indices().to_numpy()
        starts = np.searchsorted(highs, spaces)
        spans = np.searchsorted(lows, spaces, side="right") - starts
        block_indices = np.arange(spans.sum()) + (
            starts + spans - spans.cumsum()
        ).repeat(spans)
        route_keys = (
            query_indices.astype(np.int64).repeat(spans) * len(blocks) + block_indices
        )
        unique_keys, counts = np.unique(route_keys, return_counts=True)
        query_indices, block_indices = np.divmod(unique_keys, len(blocks))
        route_spaces = to_ragged_lists(
            spaces.repeat(spans)[np.argsort(route_keys, kind="stable")], counts
        )
        routes = pa.StructArray.from_arrays(
            [pa.array(blocks[block_indices]), route_spaces], ["block", "spaces"]
        )
        return to_ragged_lists(
            routes, np.bincount(query_indices, minlength=len(space_lists))
        )

    return compute_routes("spaces")
