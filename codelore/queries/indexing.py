"""Queries that build, sync and audit the vector index."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from codelore.functions.vectors import is_zero
from codelore.models.configured import get_embedder
from codelore.operators.cell_upkeep import CellLimits
from codelore.operators.index import (
    audit_vectors,
    describe_vectors,
    select_embedder_vectors,
)
from codelore.operators.skew import spread
from codelore.plans import indexing, refresh
from codelore.plans.cell_store import CellStore
from codelore.plans.vector_stores import store_converged_cells
from codelore.queries.defaults import (
    CUTOFF,
    DEPLOYED_EMBEDDER,
    DEPLOYED_WIDTH,
    EMBEDDER,
    read_deployed_chunks,
    get_notebook_paths,
    store_deployed_index,
)
from codelore.session import new_temp_path
from codelore.sources.tables import new_temp_table_name, read_table, read_tables

# Incremental sync times. Each sync adds the vectors embedded since the previous one.
_SYNC_TIMES = [datetime(2025, 3, 2, hour, tzinfo=timezone.utc) for hour in (6, 12, 18)]
_FEW_LARGE_CELLS = CellLimits(first_cells=1, most_cells=2, most_vectors=2)


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every deployed chunk, store the index and return its rows."""
    index = indexing.open_index(spark, store_deployed_index(spark, data_dir), EMBEDDER)
    return index.rows.drop(*indexing.SYNC_COLUMNS)


def index_with_hosted_embedder(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the index with the configured embedder, recorded in each row's embedder_id.

    Vectors are saved incrementally, so passing the `location` of an interrupted build resumes it.
    """
    index = indexing.create_index(
        read_deployed_chunks(spark, data_dir),
        location or new_temp_path(spark, "hosted-index"),
        get_embedder(spark),
        resumable=True,
    )
    return index.rows.drop(*indexing.SYNC_COLUMNS)


def sync_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the stored index and report each vector's source."""
    feed = read_table(spark, data_dir, "chunk_feed")
    index = indexing.sync_index(feed, store_deployed_index(spark, data_dir), EMBEDDER)
    return index.rows.drop("commit_version")


def refresh_codebase_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the codebase as of the cutoff, then refresh the chunk table and the index."""
    base_dir = new_temp_path(spark, "refresh")
    table = new_temp_table_name(spark, "chunks")
    locations = (
        *get_notebook_paths(data_dir),
        table,
        f"{base_dir}/feed",
        f"{base_dir}/index",
    )
    refresh.refresh_codebase_index(spark, *locations, EMBEDDER, exported_before=CUTOFF)
    return refresh.refresh_codebase_index(spark, *locations, EMBEDDER).rows.drop(
        "commit_version"
    )


def describe_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report health metrics for the hosted model's stored vectors by embedder and dimension."""
    return describe_vectors(read_table(spark, data_dir, "chunk_vectors"))


def audit_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys whose stored vector must be recomputed or deleted."""
    tables = read_tables(spark, data_dir, "chunk_vectors", "code_chunks", "chunk_feed")
    return audit_vectors(*tables, DEPLOYED_EMBEDDER, DEPLOYED_WIDTH)


def train_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the deployed vectors into cells until convergence and store them by cell."""
    stored_vectors = spread(read_table(spark, data_dir, "chunk_vectors"))
    vectors = select_embedder_vectors(
        stored_vectors, "row_no", DEPLOYED_EMBEDDER, DEPLOYED_WIDTH
    )
    cells = store_converged_cells(vectors, new_temp_path(spark, "cells"))
    return cells.select("row_no", "cell", "distance")


def grow_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell assignments after each of five incremental syncs.

    The first four add vectors and the fifth deletes the keys that fail the audit.
    """
    stored_vectors = read_table(spark, data_dir, "chunk_vectors").where(
        ~is_zero("embedding")
    )
    batch_index = sum(
        (col("embedded_at") >= sync_time).cast("int") for sync_time in _SYNC_TIMES
    )
    batches = [
        select_embedder_vectors(
            stored_vectors.where(batch_index == i),
            "row_no",
            DEPLOYED_EMBEDDER,
            DEPLOYED_WIDTH,
        )
        for i in range(len(_SYNC_TIMES) + 1)
    ]
    store = CellStore(spark, new_temp_path(spark, "cell-index"))
    empty_batch = batches[0].limit(0)
    store.build(empty_batch, shape=_FEW_LARGE_CELLS)
    snapshots = [
        *map(store.sync, batches),
        store.sync(empty_batch, audit_index(spark, data_dir)),
    ]
    assignments = (
        snapshot.vectors.select(
            lit(stage).cast("long").alias("stage"), "row_no", "cell"
        )
        for stage, snapshot in enumerate(snapshots, 1)
    )
    return reduce(DataFrame.union, assignments)
