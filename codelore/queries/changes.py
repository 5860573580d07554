"""Queries on the chunk table's change feed."""

from pyspark.sql import DataFrame, SparkSession

from codelore.operators import changes, chunking
from codelore.plans import ingest, refresh
from codelore.queries.defaults import CUTOFF, get_notebook_paths
from codelore.session import new_temp_path
from codelore.sources.tables import new_temp_table_name, read_table, read_tables


def chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the diff between the earlier and current ingests, and its rollback, as a feed."""
    paths = get_notebook_paths(data_dir)
    old_notebooks = ingest.read_notebooks(spark, *paths, exported_before=CUTOFF)
    old_chunks = ingest.build_numbered_chunks(old_notebooks)
    new_chunks = ingest.build_numbered_chunks(ingest.read_notebooks(spark, *paths))
    feed = refresh.open_feed(spark, new_temp_path(spark, "feed"))
    refresh.record_commit(feed, old_chunks, new_chunks, version=1)
    refresh.record_commit(feed, new_chunks, old_chunks, version=2)
    return feed.read().drop("committed_at")


def renumber_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed and map the remaining keys to consecutive document and chunk numbers."""
    return chunking.renumber_chunks(
        changes.apply_changes(*_read_chunks_and_feed(spark, data_dir))
    )


def net_chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed to one net change per key, dropping keys that end up unchanged."""
    return changes.compact_changes(*_read_chunks_and_feed(spark, data_dir))


def restore_chunk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the chunk table as of the cutoff."""
    target_table = new_temp_table_name(spark, "restored_chunks")
    return refresh.restore_chunk_table(
        *_read_chunks_and_feed(spark, data_dir), CUTOFF, target_table
    )


def chunk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each key with its validity period."""
    return changes.build_chunk_history(*_read_chunks_and_feed(spark, data_dir))


def embedding_work_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each commit's text needs new embeddings."""
    return changes.summarize_embedding_work(*_read_chunks_and_feed(spark, data_dir))


def stale_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages that were served after their chunk had changed."""
    served = read_table(spark, data_dir, "served_passages")
    return changes.stale_citations(served, *_read_chunks_and_feed(spark, data_dir))


def _read_chunks_and_feed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "code_chunks", "chunk_feed")
