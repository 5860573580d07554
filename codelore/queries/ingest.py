"""Queries that ingest notebooks into the chunk table and inspect its contents."""

from pyspark.sql import DataFrame, SparkSession

from codelore.operators import chunking, lineage, notebooks
from codelore.operators.skew import spread
from codelore.plans import ingest
from codelore.queries.defaults import read_deployed_chunks, get_notebook_paths
from codelore.sources.tables import new_temp_table_name, read_table


def ingest_codebase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the workspace's notebooks into numbered 100-word chunks and write the chunk table."""
    return ingest.ingest_codebase(
        spark, *get_notebook_paths(data_dir), new_temp_table_name(spark, "chunks")
    )


def quarantined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workspace and return the quarantined notebooks with the reason for each."""
    table = new_temp_table_name(spark, "chunks")
    ingest.ingest_codebase(spark, *get_notebook_paths(data_dir), table)
    return spark.table(ingest.quarantine_table_name(table))


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each workspace entry as excluded, missing an export or ready to ingest."""
    return notebooks.build_source_manifest(
        read_table(spark, data_dir, "workspace_entries"),
        read_table(spark, data_dir, "notebook_exports"),
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each export to text, recording the error if decoding fails."""
    exports = spread(read_table(spark, data_dir, "notebook_exports")).dropDuplicates(
        ["export_id"]
    )
    return notebooks.decode_payloads(
        exports.select("export_id", "notebook_path", "content")
    )


def chunk_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count and the array of 100-word chunks for each prose document."""
    chunked = chunking.chunk_words(
        spread(read_table(spark, data_dir, "documents")), "text"
    )
    return chunked.select("doc_id", "word_count", "chunks")


def document_chunks(
    spark: SparkSession, data_dir: str, file_no: int | None = None
) -> DataFrame:
    """Return all chunks of one document (the first by default) to spot-check ingestion."""
    return chunking.get_document_chunks(
        read_table(spark, data_dir, "code_chunks"), file_no
    )


def reassemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each notebook's stored chunks into its full text."""
    return chunking.reassemble_documents(read_deployed_chunks(spark, data_dir))


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the notebooks that reference each table."""
    return lineage.summarize_table_usage(read_deployed_chunks(spark, data_dir))


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive upstream sources of each table."""
    return lineage.build_table_lineage(read_deployed_chunks(spark, data_dir))
