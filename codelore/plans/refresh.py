"""Keep the chunk table, its change feed and the index in sync with codebase changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from codelore.models import Embedder
from codelore.operators.changes import apply_changes, compute_chunk_changes
from codelore.operators.index import VectorIndex
from codelore.operators.skew import spread
from codelore.plans.indexing import (
    create_index,
    open_index_table,
    open_index,
    sync_index,
)
from codelore.plans.ingest import ingest_codebase, ingest_folder_tree
from codelore.schemas import CHUNK_COLUMNS
from codelore.sources.stored_table import StoredTable
from codelore.sources.tables import conform_chunks, open_table, replace_table


def open_feed(spark: SparkSession, location: str) -> StoredTable:
    """Return the change feed table, which may not exist yet."""
    return StoredTable(spark, location, ["commit_version", "row_no"])


def last_version(feed: StoredTable) -> int:
    """Return the highest commit_version in a stored feed, or 0."""
    return feed.properties.get("last_version", 0)


def record_commit(
    feed: StoredTable, old: DataFrame, new: DataFrame, version: int
) -> None:
    """Append the changes from `old` to `new` to the feed, unless it already has that version."""
    if feed.exists and version <= last_version(feed):
        if not feed.read().where(col("commit_version") == version).isEmpty():
            return
    changes = compute_chunk_changes(old, new, version).withColumn(
        "committed_at", current_timestamp()
    )
    feed.append(changes, last_version=max(version, last_version(feed)))


def refresh_codebase_index(
    spark: SparkSession,
    entries_path: str,
    exports_path: str,
    table: str,
    feed_location: str,
    index_location: str,
    embedder: Embedder,
    **ingest_options,
) -> VectorIndex:
    """Ingest the codebase into `table` and sync the index with it."""
    _check_embedder(spark, index_location, embedder)
    ingest_codebase(spark, entries_path, exports_path, table, **ingest_options)
    return sync_from_table(spark, table, feed_location, index_location, embedder)


def refresh_folder_index(
    spark: SparkSession,
    root: str,
    table: str,
    feed_location: str,
    index_location: str,
    embedder: Embedder,
    **ingest_options,
) -> VectorIndex:
    """Ingest a folder tree into `table` and sync the index with it."""
    _check_embedder(spark, index_location, embedder)
    ingest_folder_tree(spark, root, table, **ingest_options)
    return sync_from_table(spark, table, feed_location, index_location, embedder)


def sync_from_table(
    spark: SparkSession,
    table: str,
    feed_location: str,
    index_location: str,
    embedder: Embedder,
) -> VectorIndex:
    """Build the index for a chunk table or, if the index exists, record and merge the changes.

    The table is diffed against the index only after pending feed changes have been applied, so a
    run can fail at any point and the next one still leaves the index matching the chunk table.
    """
    feed = open_feed(spark, feed_location)
    index_exists = StoredTable(spark, index_location).exists
    index = (
        _apply_pending_changes(feed, index_location, embedder) if index_exists else None
    )
    chunks = conform_chunks(open_table(spark, table))
    if index is None:
        feed_version = last_version(feed)
        return create_index(
            spread(chunks), index_location, embedder, feed_version=feed_version
        )
    record_commit(
        feed, index.rows.select(*CHUNK_COLUMNS), chunks, last_version(feed) + 1
    )
    return _apply_pending_changes(feed, index_location, embedder)


def restore_chunk_table(
    chunks: DataFrame, feed: DataFrame, restore_point: datetime, table: str
) -> DataFrame:
    """Overwrite `table` with the chunks as of `restore_point`, and return the stored rows."""
    return replace_table(apply_changes(chunks, feed, restore_point), table)


def _check_embedder(spark: SparkSession, location: str, embedder: Embedder) -> None:
    """Fail fast on an embedder mismatch, before the chunk table is modified."""
    if StoredTable(spark, location).exists:
        open_index_table(spark, location, embedder)


def _apply_pending_changes(
    feed: StoredTable, location: str, embedder: Embedder
) -> VectorIndex:
    applied_version = open_index_table(feed.spark, location, embedder).properties[
        "feed_version"
    ]
    if applied_version >= last_version(feed):
        return open_index(feed.spark, location, embedder)
    pending_changes = feed.read().where(col("commit_version") > applied_version)
    return sync_index(pending_changes, location, embedder, last_version(feed))
