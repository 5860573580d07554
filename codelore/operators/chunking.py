"""Split texts into fixed-size word chunks, number the chunks and reassemble documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
)

from codelore.functions.text import word_count, word_groups, words
from codelore.functions.values import evaluate_once
from codelore.operators.materialize import materialize
from codelore.operators.running import compute_global_offsets, with_offsets
from codelore.operators.skew import skew_lookup_join
from codelore.schemas import CHUNK_COLUMNS

MAX_WORDS = 100

DOCUMENT_ORDER = ("file_path", "file_name")
_CHUNK_ORDER = ("chunk_no", "row_no")
_CHUNKS_PER_SECTION = 1024


def check_chunk_size(max_words: int) -> None:
    """Raise a `ValueError` if `max_words` is less than 1."""
    if max_words < 1:
        raise ValueError(f"a chunk must hold at least 1 word, not {max_words}")


def tokenize_words(df: DataFrame, text_col: str = "file_text") -> DataFrame:
    """Tokenize `text_col`, adding the `words` array and word_count."""
    tokenized = df.withColumn("words", evaluate_once(words(text_col)))
    return tokenized.withColumn("word_count", F.size("words").cast("long"))


def chunk_words(
    df: DataFrame, text_col: str = "file_text", max_words: int = MAX_WORDS
) -> DataFrame:
    """Add word_count, the `chunks` array and chunk_count. Chunks do not overlap."""
    check_chunk_size(max_words)
    chunked = tokenize_words(df, text_col).withColumn(
        "chunks", word_groups("words", max_words)
    )
    return chunked.withColumn("chunk_count", ceil(col("word_count") / max_words)).drop(
        "words"
    )


def explode_chunks(chunked: DataFrame) -> DataFrame:
    """Explode the `chunks` array from `chunk_words` into rows with chunk_no and chunk_text."""
    passthrough_cols = [
        name
        for name in chunked.columns
        if name not in ("chunks", "word_count", "chunk_count")
    ]
    # posexplode_outer stops Catalyst from inferring a filter that would chunk each text twice.
    exploded = chunked.select(
        *passthrough_cols, posexplode_outer("chunks").alias("chunk_no", "chunk_text")
    )
    exploded = exploded.where(isnotnull("chunk_text"))
    return exploded.withColumn("chunk_no", col("chunk_no").cast("long") + 1)


def chunk_documents(
    documents: DataFrame, text_col: str = "file_text", max_words: int = MAX_WORDS
) -> DataFrame:
    """Return one row per chunk: the document's other columns, chunk_no (1-based) and chunk_text."""
    return explode_chunks(chunk_words(documents, text_col, max_words).drop(text_col))


def number_documents(
    documents: DataFrame, order_by: Sequence[str] = DOCUMENT_ORDER, **lengths: Column
) -> DataFrame:
    """Add a contiguous, 0-based file_no, ordered by the unique, non-null `order_by` columns.

    Each entry in `lengths` adds a column with its sum over the preceding documents. Only keys are
    sorted, so `documents` is read twice and should be materialized. If it has the `shelf` column
    from `buckets.stage_in_buckets`, the offsets are joined back without shuffling the documents.
    """
    lengths = {"file_no": lit(1), **lengths}
    join_keys = [*order_by, "shelf"] if "shelf" in documents.columns else order_by
    keys = documents.select(
        *join_keys, *(length.alias(name) for name, length in lengths.items())
    )
    offsets = compute_global_offsets(
        keys, {name: col(name) for name in lengths}, order_by
    )
    return skew_lookup_join(documents.drop(*lengths), offsets, join_keys)


def number_chunks(
    chunks: DataFrame, order_by: Sequence[str] = ("file_no", "chunk_no")
) -> DataFrame:
    """Add a contiguous, 0-based row_no across all chunks, ordered by `order_by`."""
    return compute_global_offsets(chunks, {"row_no": lit(1)}, order_by).df


def assign_document_offsets(chunked: DataFrame) -> DataFrame:
    """Add file_no and first_row_no to the materialized output of `chunk_words`."""
    return number_documents(chunked, first_row_no=col("chunk_count"))


def build_chunk_table(documents: DataFrame) -> DataFrame:
    """Build the chunk table from the output of `assign_document_offsets`, without sorting chunks."""
    row_no = col("first_row_no") + col("chunk_no") - 1
    return explode_chunks(documents).withColumn("row_no", row_no).select(*CHUNK_COLUMNS)


def get_document_chunks(chunks: DataFrame, file_no: int | None = None) -> DataFrame:
    """Return all chunks of one document, defaulting to the lowest file_no."""
    if file_no is None:
        file_no = chunks.agg(F.min("file_no")).first()[0]
    return chunks.where(col("file_no") == file_no)


def renumber_chunks(chunks: DataFrame) -> DataFrame:
    """Map each key (old_row_no) to a new contiguous row_no and file_no, ordered by file path."""
    keys = materialize(
        chunks.select(col("row_no").alias("old_row_no"), "file_path", "chunk_no")
    )
    numbered = number_chunks(keys, ["file_path", "chunk_no", "old_row_no"])
    paths = keys.select("file_path").distinct()
    documents = compute_global_offsets(paths, {"file_no": lit(1)}, ["file_path"])
    mapping = skew_lookup_join(numbered, documents, ["file_path"])
    return mapping.select("old_row_no", "row_no", "file_no", "file_path", "chunk_no")


def reassemble_documents(chunks: DataFrame) -> DataFrame:
    """Concatenate each file_path's words in order into file_text, with chunk_count and word_count.

    Sections of a long document are assembled in parallel, so the final step only concatenates them.
    """
    tokenized = tokenize_words(chunks, "chunk_text")
    tokenized = tokenized.withColumn("file_text", array_join("words", " "))
    section = floor(col("chunk_no") / _CHUNKS_PER_SECTION).alias("section")
    sections = tokenized.groupBy("file_path", section).agg(
        _concat_in_order("file_text", _CHUNK_ORDER),
        count("*").alias("chunk_count"),
        F.sum("word_count").alias("word_count"),
    )
    return sections.groupBy("file_path").agg(
        _concat_in_order("file_text", ["section"]),
        F.sum("chunk_count").alias("chunk_count"),
        F.sum("word_count").alias("word_count"),
    )


def rechunk_documents(chunks: DataFrame, chunk_sizes: Sequence[int]) -> DataFrame:
    """Rechunk the documents at each size, returning max_words, file_path, chunk_no and chunk_text.

    Each existing chunk is sliced into the target chunks it overlaps, based on its word offset in
    the document, so whole documents never need to be held in memory.
    """
    check_chunk_size(min(chunk_sizes))
    source_chunks = chunks.select("file_path", *_CHUNK_ORDER, "chunk_text")
    with_start = with_offsets(
        source_chunks, {"start": word_count("chunk_text")}, _CHUNK_ORDER, ["file_path"]
    )
    size = col("max_words")
    start = col("start")
    target = col("target")
    end = start + col("word_count") - 1
    slice_offset = greatest(target * size - start, lit(0))
    slice_length = (target + 1) * size - start - slice_offset
    word_slice = F.slice(
        "words", (slice_offset + 1).cast("int"), slice_length.cast("int")
    )
    return (
        tokenize_words(with_start, "chunk_text")
        .where(col("word_count") > 0)
        .withColumn(
            "max_words", explode(lit(sorted(set(chunk_sizes))).cast("array<long>"))
        )
        .withColumn("target", explode(sequence(floor(start / size), floor(end / size))))
        .withColumn("chunk_text", array_join(word_slice, " "))
        .groupBy("max_words", "file_path", (target + 1).alias("chunk_no"))
        .agg(_concat_in_order("chunk_text", ["start"]))
    )


def _concat_in_order(text_col: str, order_by: Sequence[str]) -> Column:
    """Concatenate a group's non-empty texts in order, separated by single spaces."""
    sorted_texts = sort_array(collect_list(struct(*order_by, text_col)))[text_col]
    return array_join(array_remove(sorted_texts, ""), " ").alias(text_col)
