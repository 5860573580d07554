"""Streaming jobs that keep the assistant's chunks and vector index up to date."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from codelore.models import Embedder
from codelore.operators.chunking import (
    MAX_WORDS,
    check_chunk_size,
    chunk_words,
    explode_chunks,
)
from codelore.operators.index import VectorIndex
from codelore.operators.materialize import materialize, measure
from codelore.operators.notebooks import (
    EXCLUDED_NAMES,
    EXPORT_ORDER,
    decode_payloads,
    select_sources_to_ingest,
)
from codelore.operators.skew import keep_latest_per_key, skew_lookup_join
from codelore.plans.indexing import open_index_table, open_index, sync_index
from codelore.sources.stored_table import StoredTable
from codelore.streaming.runner import materialize_stream, run_batches


def sync_index_stream(
    change_feed: DataFrame, location: str, embedder: Embedder, checkpoint: str
) -> VectorIndex:
    """Apply unprocessed change feed rows to the stored index, and return the reloaded index."""
    open_index_table(change_feed.sparkSession, location, embedder)
    run_batches(
        change_feed,
        checkpoint,
        lambda batch_df: sync_index(batch_df, location, embedder),
    )
    return open_index(change_feed.sparkSession, location, embedder)


def ingest_export_stream(
    exports: DataFrame,
    entries: DataFrame,
    location: str,
    checkpoint: str,
    excluded_names: Collection[str] = EXCLUDED_NAMES,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Upsert the chunks of each selected notebook's latest decodable export; return all chunks.

    A notebook's chunks are stored in one row, so a newer export replaces them atomically.
    Exports that fail to decode go to the "quarantine" table under `location`.
    """
    check_chunk_size(max_words)
    source_paths = measure(
        select_sources_to_ingest(entries, excluded_names).select("file_path")
    )

    def merge_batch(batch_df: DataFrame) -> None:
        notebooks_table = StoredTable(batch_df.sparkSession, location, ["file_path"])
        quarantine_table = StoredTable(
            batch_df.sparkSession, f"{location}/quarantine", ["export_id"]
        )
        incoming_df = batch_df.select(
            col("notebook_path").alias("file_path"), *EXPORT_ORDER, "content"
        )
        incoming_df = skew_lookup_join(
            incoming_df, source_paths, ["file_path"], "left_semi"
        ).dropDuplicates(["export_id"])
        decoded_df = materialize(decode_payloads(incoming_df))
        invalid_df = decoded_df.select(
            "export_id", "file_path", col("error").alias("reason")
        ).dropna()
        quarantine_table.upsert(invalid_df)

        latest_df = keep_latest_per_key(
            decoded_df.where(isnull("error")), ["file_path"], EXPORT_ORDER
        )
        if notebooks_table.exists:
            sort_key = struct(*EXPORT_ORDER)
            existing_df = notebooks_table.rows_for(decoded_df.select("file_path"))
            latest_df = latest_df.join(
                existing_df.select("file_path", sort_key.alias("held")),
                "file_path",
                "left",
            )
            latest_df = latest_df.where(isnull("held") | (sort_key > col("held")))
        chunked_df = chunk_words(latest_df, "file_text", max_words)
        notebooks_table.upsert(chunked_df.select("file_path", *EXPORT_ORDER, "chunks"))

    materialize_stream(exports, merge_batch, location, checkpoint)
    return read_notebook_chunks(exports.sparkSession, location)


def read_notebook_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Read file_path, chunk_no, chunk_text and export_id from the `ingest_export_stream` table."""
    chunks = explode_chunks(StoredTable(spark, location).read())
    return chunks.select("file_path", "chunk_no", "chunk_text", "export_id")
