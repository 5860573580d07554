"""Text embedding, vector indexing of chunk tables, and health reports on stored vectors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from codelore.functions.text import text_hash
from codelore.functions.vectors import is_valid_vector, is_zero, norm
from codelore.models import Embedder
from codelore.models.factories import with_loaded_model
from codelore.operators.approximate import CellIndex
from codelore.operators.changes import is_delete, get_latest_changes
from codelore.operators.matrices import to_lists
from codelore.operators.memory import release_freed_memory
from codelore.operators.postings import PostingIndex

VECTOR_COLUMNS = ("embedding", "text_hash", "embedder_id")
UNSTORED = "unstored"

_EMBED_BATCH_SIZE = 2048


@dataclass(frozen=True)
class VectorIndex:
    """Rows with an `embedding` column, their embedder, and the key, text and URI column names.

    A persisted index may also store its vectors as `cells` or `postings`, so that a search reads
    only a small subset. `effort` scales how many of them an approximate search reads.
    """

    rows: DataFrame
    embedder: Embedder
    key: tuple[str, ...] = ("row_no",)
    text: str = "chunk_text"
    uri: str = "file_path"
    name: str = UNSTORED
    cells: CellIndex | None = None
    postings: PostingIndex | None = None
    effort: float = 1.0


def embed_text(
    df: DataFrame, text: str, embedder: Embedder, with_refusal: bool = False
) -> DataFrame:
    """Add the `embedding` of a text column, computed in Arrow batches. Null is treated as empty.

    A text that the embedder refuses gets a zero vector; `with_refusal` adds the reason as a column.
    """

    @arrow_udf("embedding array<float>, refusal string")
    def embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for model, texts in with_loaded_model(embedder, batches):
            yield _embed_batch(model, embedder.width, texts)
        release_freed_memory()

    output_cols = ("embedding", "refusal") if with_refusal else ("embedding",)
    embedded = df.withColumn("_embedded", embed_udf(text))
    return embedded.withColumns(
        {name: col("_embedded")[name] for name in output_cols}
    ).drop("_embedded")


def build_index(
    chunks: DataFrame,
    embedder: Embedder,
    key: str = "row_no",
    text: str = "chunk_text",
    columns: Sequence[str] | None = None,
    embed_fn: Callable[[DataFrame, str, Embedder], DataFrame] = embed_text,
) -> DataFrame:
    """Embed `chunks` and return the key, synced `columns` (all by default) and `VECTOR_COLUMNS`.

    Raises a `ValueError` if a key is null or duplicated.
    """
    key_counts = chunks.groupBy(key).agg(count("*").alias("_rows"))
    for invalid_key, row_count in (
        key_counts.where(isnull(key) | (col("_rows") > 1)).orderBy(key).take(1)
    ):
        raise ValueError(
            f"{key} must be unique and not null, but {row_count} row(s) have {invalid_key!r}"
        )
    synced_cols = dict.fromkeys(
        [key, *(chunks.columns if columns is None else columns)]
    )
    return embed_fn(chunks, text, embedder).select(
        *synced_cols,
        "embedding",
        text_hash(coalesce(text, lit(""))).alias("text_hash"),
        lit(embedder.embedder_id).alias("embedder_id"),
    )


def build_transient_index(
    chunks: DataFrame,
    embedder: Embedder,
    key: Sequence[str] = ("row_no",),
    uri: str = "file_path",
) -> VectorIndex:
    """Return a single-use index that embeds `chunks` lazily at search time."""
    return VectorIndex(
        embed_text(chunks, "chunk_text", embedder), embedder, tuple(key), uri=uri
    )


def vector_space_id(embedder_id: Column, width: Column) -> Column:
    """Hash an embedder ID and width into `space`. Vectors are comparable only within a space."""
    return xxhash64(embedder_id, width).alias("space")


def select_valid_vectors(
    df: DataFrame, key: str, vector_col: str = "embedding"
) -> DataFrame:
    """Return the key, embedding and space of rows whose vector is valid for search."""
    space_id = vector_space_id(col("embedder_id"), size(vector_col))
    return df.where(is_valid_vector(vector_col)).select(
        key, col(vector_col).alias("embedding"), space_id
    )


def select_embedder_vectors(
    df: DataFrame, key: str, embedder_id: str, width: int, vector_col: str = "embedding"
) -> DataFrame:
    """Apply `select_valid_vectors` to the rows with the given embedder and width."""
    matching_rows = df.where(
        (col("embedder_id") == embedder_id) & (size(vector_col) == width)
    )
    return select_valid_vectors(matching_rows, key, vector_col)


def describe_vectors(vectors: DataFrame) -> DataFrame:
    """Report the count, health and age of stored vectors per embedder and width."""
    is_valid = col("usable")
    width = coalesce(array_size("embedding"), lit(0)).cast("long").alias("width")
    return (
        vectors.withColumn("usable", is_valid_vector("embedding"))
        .groupBy("embedder_id", width)
        .agg(
            count("*").alias("vectors"),
            count_if(~is_valid).alias("unusable"),
            count_if(is_valid & is_zero("embedding")).alias("zero_vectors"),
            avg(when(is_valid, norm("embedding"))).alias("mean_norm"),
            F.min("embedded_at").alias("first_embedded_at"),
            F.max("embedded_at").alias("last_embedded_at"),
        )
    )


def audit_vectors(
    vectors: DataFrame,
    chunks: DataFrame,
    change_feed: DataFrame,
    embedder_id: str,
    width: int,
) -> DataFrame:
    """List the keys where `vectors`, built from `chunks`, are out of sync after `change_feed`.

    `problem` is the first match among "orphan", "missing", "other_embedder", "bad_vector" and
    "outdated". Texts and vectors are reduced to hashes and validity flags before the shuffle.
    """
    fingerprint = struct("file_path", text_hash("chunk_text").alias("text"))
    snapshot = chunks.select("row_no", fingerprint.alias("embedded"))
    post_image = when(~is_delete(), fingerprint).alias("changed")
    latest_changes = get_latest_changes(
        change_feed.select("row_no", "commit_version", post_image)
    )
    is_valid = (
        is_valid_vector("embedding")
        & (size("embedding") == width)
        & ~is_zero("embedding")
    )
    vector_status = vectors.select("row_no", "embedder_id", is_valid.alias("sound"))
    current = when(isnull("commit_version"), col("embedded")).otherwise(col("changed"))
    problem = (
        when(current.isNull(), when(isnotnull("embedder_id"), "orphan"))
        .when(isnull("embedder_id"), "missing")
        .when(col("embedder_id") != embedder_id, "other_embedder")
        .when(~col("sound"), "bad_vector")
        .when(~current["text"].eqNullSafe(col("embedded.text")), "outdated")
    )
    return (
        snapshot.join(latest_changes, "row_no", "full")
        .join(vector_status, "row_no", "full")
        .select(
            "row_no", problem.alias("problem"), current["file_path"].alias("file_path")
        )
        .where(isnotnull("problem"))
    )


def _embed_batch(model: Embedder, width: int, texts: pa.Array) -> pa.Array:
    """Return each text's embedding and refusal, deduplicating texts before calling the model."""

    def embed(batch: list[str]) -> tuple[np.ndarray, list[str | None]]:
        if hasattr(model, "embed_or_refuse"):
            return model.embed_or_refuse(batch)
        return model.embed(batch), [None] * len(batch)

    release_freed_memory()
    encoded = pc.fill_null(texts, "").dictionary_encode()
    unique_texts = encoded.dictionary
    vectors = np.empty((len(unique_texts), width), np.float32)
    refusals = []
    for start in range(0, len(unique_texts), _EMBED_BATCH_SIZE):
        batch_slice = slice(start, start + _EMBED_BATCH_SIZE)
        batch_vectors, refusals[batch_slice] = embed(
            unique_texts[batch_slice].to_pylist()
        )
        batch_vectors = np.asarray(batch_vectors, np.float32)
        if (
            batch_vectors.shape != vectors[batch_slice].shape
            or not np.isfinite(batch_vectors).all()
        ):
            raise ValueError(f"each vector must be {width} finite numbers")
        vectors[batch_slice] = batch_vectors
    fields = [to_lists(vectors), pa.array(refusals, pa.string())]
    return pa.StructArray.from_arrays(fields, ["embedding", "refusal"]).take(
        encoded.indices
    )
