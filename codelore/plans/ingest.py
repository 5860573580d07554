"""Ingest documents into the chunk table from notebook exports or files.

Each job overwrites the named catalog table. Unreadable sources are written, with the failure
reason, to a table of the same name suffixed with "_quarantine". With `strict`, they fail the job
before the chunk table is modified.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, isnull, lit

from codelore.operators.chunking import (
    MAX_WORDS,
    check_chunk_size,
    build_chunk_table,
    chunk_words,
    assign_document_offsets,
)
from codelore.operators.notebooks import (
    EXCLUDED_NAMES,
    exclude_sources,
    fetch_notebooks,
)
from codelore.sources.buckets import stage_in_buckets, allow_partial_key_bucket_joins
from codelore.sources.files import list_sources, read_documents, read_text_folder
from codelore.sources.tables import (
    read_validated_parquet,
    replace_table,
    write_chunk_table,
)


def quarantine_table_name(table: str) -> str:
    """Return the name of a chunk table's quarantine table (file_name, file_path, reason)."""
    return f"{table}_quarantine"


def read_notebooks(
    spark: SparkSession,
    entries_path: str,
    exports_path: str,
    excluded: Collection[str] = EXCLUDED_NAMES,
    exported_before: datetime | None = None,
) -> DataFrame:
    """Validate both inputs and return the notebook texts, optionally as of an earlier time."""
    entries = read_validated_parquet(spark, entries_path, "workspace_entries")
    exports = read_validated_parquet(spark, exports_path, "notebook_exports")
    if exported_before is not None:
        exports = exports.where(col("exported_at") < exported_before)
    return fetch_notebooks(entries, exports, excluded)


def texts_as_documents(
    texts: DataFrame, file_name: Column, text_column: str
) -> DataFrame:
    """Convert a text column to the document schema, with synthetic /NAME/tables/NAME paths."""
    return texts.select(
        file_name.alias("file_name"),
        concat(lit("/"), file_name, lit("/tables/"), file_name).alias("file_path"),
        col(text_column).alias("file_text"),
        lit(None).cast("string").alias("error"),
    )


def build_numbered_chunks(
    documents: DataFrame, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return the chunks that ingesting `documents` would produce, without overwriting a table."""
    return build_chunk_table(
        _number_valid_documents(_decode_and_chunk(documents, max_words))
    )


def ingest_codebase(
    spark: SparkSession,
    entries_path: str,
    exports_path: str,
    table: str,
    *,
    excluded: Collection[str] = EXCLUDED_NAMES,
    max_words: int = MAX_WORDS,
    strict: bool = False,
    exported_before: datetime | None = None,
) -> DataFrame:
    """Ingest the latest export of each listed notebook and return the stored chunks."""
    check_chunk_size(max_words)
    notebooks = read_notebooks(
        spark, entries_path, exports_path, excluded, exported_before
    )
    _write_ingest_tables(notebooks, table, max_words, strict)
    return spark.table(table)


def ingest_folder_tree(
    spark: SparkSession,
    root: str,
    table: str,
    *,
    excluded: Collection[str] = EXCLUDED_NAMES,
    suffix: str = "",
    max_words: int = MAX_WORDS,
    strict: bool = False,
) -> DataFrame:
    """Ingest the file NAME/tables/NAME of each child of `root` and return the stored chunks."""
    manifest = exclude_sources(list_sources(spark, root, suffix), excluded)
    _write_ingest_tables(read_documents(manifest, root), table, max_words, strict)
    return spark.table(table)


def ingest_text_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    *,
    pattern: str = "*.txt",
    max_words: int = MAX_WORDS,
    strict: bool = False,
) -> DataFrame:
    """Ingest the files matching `pattern` in a flat folder.

    Returns file_name, file_no, file_text and the number of stored chunks for each file.
    """
    documents = read_text_folder(spark, folder, pattern)
    files = _write_ingest_tables(documents, table, max_words, strict, ["file_text"])
    chunk_counts = (
        spark.table(table).groupBy("file_no").agg(count("*").alias("chunk_count"))
    )
    report = (
        files.drop("chunk_count")
        .join(chunk_counts, "file_no", "left")
        .fillna(0, ["chunk_count"])
    )
    return report.select("file_name", "file_no", "file_text", "chunk_count")


def _write_ingest_tables(
    documents: DataFrame,
    table: str,
    max_words: int,
    strict: bool,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Write the quarantine and chunk tables, and return the numbered documents."""
    chunked = _decode_and_chunk(documents, max_words, extra_columns)
    failed = chunked.select(
        "file_name", "file_path", col("error").alias("reason")
    ).dropna()
    quarantine = replace_table(failed, quarantine_table_name(table))
    for source in quarantine.take(1) if strict else ():
        raise ValueError(f"cannot read {source.file_path}: {source.reason}")
    numbered = _number_valid_documents(chunked)
    with allow_partial_key_bucket_joins(documents.sparkSession):
        write_chunk_table(build_chunk_table(numbered), table)
    return numbered


def _decode_and_chunk(
    documents: DataFrame, max_words: int, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Decode, chunk and stage each text once, so numbering only scans the small columns."""
    chunked = chunk_words(documents, "file_text", max_words)
    chunked = chunked.select(
        "file_name", "file_path", "error", "chunks", "chunk_count", *extra_columns
    )
    return stage_in_buckets(chunked, "file_path")


def _number_valid_documents(chunked: DataFrame) -> DataFrame:
    return assign_document_offsets(chunked.where(isnull("error")))
