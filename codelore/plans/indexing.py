"""Build, open and sync the stored vector index.

In addition to the synced columns and the vector, each row stores the commit_version of the change
that wrote it and a vector_source: "kept" (unchanged since the build), "reused" (copied from a row
with the same text) or "embedded" (computed during a sync). Deletes leave a tombstone so that a
late-arriving older change cannot restore the key. Versions are compared per key, so an index must
consume a single change feed.

Stored under the main table are `holders`, a lookup table from text hash to keys, and optional cells
or posting lists for search. A sync updates these first and commits the main table last, which pins
their versions. As a result, syncs are atomic and searches never need to write.
"""

from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, conv, isnotnull, isnull, lit, substring

from codelore.functions.text import text_hash
from codelore.models import Embedder, HostedEmbedder
from codelore.operators.approximate import CellIndex
from codelore.operators.cell_upkeep import CellLimits
from codelore.operators.changes import is_delete, get_latest_changes
from codelore.operators.index import (
    VECTOR_COLUMNS,
    VectorIndex,
    build_index,
    embed_text,
    select_valid_vectors,
)
from codelore.operators.materialize import materialize, measure, passing_stages, stage
from codelore.operators.postings import PostingIndex
from codelore.operators.retrieval import DEFAULT_K, preview_hits, similarity_search
from codelore.operators.skew import skew_lookup_join
from codelore.plans.cell_store import CellStore
from codelore.plans.model_calls import embed_resumably
from codelore.plans.posting_store import PostingStore
from codelore.sources.stored_table import StoredTable

SYNC_COLUMNS = ("commit_version", "vector_source")

_SEARCH_STORES = {"cells": CellStore, "postings": PostingStore}
# The hash lookup table is keyed on the first 60 bits of the text hash.
_PREFIX_DIGITS = 15


def create_index(
    chunks: DataFrame,
    location: str,
    embedder: Embedder,
    *,
    key: str = "row_no",
    text: str = "chunk_text",
    uri: str = "file_path",
    columns: Sequence[str] | None = None,
    resumable: bool = False,
    feed_version: int = 0,
    approximate: bool = False,
) -> VectorIndex:
    """Embed `chunks`, overwrite the index at `location` and return the reloaded index.

    With `resumable` (always enabled for hosted embedders), each distinct text is embedded once and
    cached incrementally, so later builds or syncs at this location embed only uncached texts.
    `feed_version` is the last change feed commit already reflected in `chunks`.
    `approximate` also runs `prepare_approximate_search`.
    """
    table = StoredTable(chunks.sparkSession, location, [key], order=[key])
    embed = _choose_embed_function(table, embedder, resumable)
    rows = build_index(chunks.drop(*SYNC_COLUMNS), embedder, key, text, columns, embed)
    metadata_cols = {
        "commit_version": lit(None).cast("long"),
        "vector_source": lit("kept"),
        "deleted": lit(False),
    }
    table.replace(
        rows.withColumns(metadata_cols),
        embedder_id=embedder.embedder_id,
        width=embedder.width,
        text=text,
        uri=uri,
        columns=rows.drop(*VECTOR_COLUMNS).columns,
        feed_version=feed_version,
        resumable=resumable,
    )
    _get_or_create_hash_lookup(table)
    finalize = prepare_approximate_search if approximate else open_index
    return finalize(chunks.sparkSession, location, embedder)


def open_index(spark: SparkSession, location: str, embedder: Embedder) -> VectorIndex:
    """Load the latest committed version of an index, which must have been built with `embedder`."""
    table = open_index_table(spark, location, embedder)
    return VectorIndex(
        table.read().where(~col("deleted")).drop("deleted"),
        embedder,
        tuple(table.key),
        table.properties["text"],
        table.properties["uri"],
        name=table.location.rpartition("/")[2],
        effort=table.properties.get("effort", 1.0),
        **{name: store.open() for name, store in _get_search_stores(table).items()},
    )


def prepare_approximate_search(
    spark: SparkSession, location: str, embedder: Embedder
) -> VectorIndex:
    """Ensure the index has posting lists if its embedder is `sparse`, or cells otherwise."""
    build_store = index_postings if getattr(embedder, "sparse", False) else index_cells
    build_store(spark, location, embedder)
    return open_index(spark, location, embedder)


def index_cells(
    spark: SparkSession,
    location: str,
    embedder: Embedder,
    shape: CellLimits = CellLimits(),
) -> CellIndex:
    """Return the index's cells, training them if missing. Later syncs keep them up to date.

    Cells support approximate search and let exact search prune much of the index.
    """
    return _build_search_store(
        open_index_table(spark, location, embedder), "cells", shape
    )


def index_postings(
    spark: SparkSession, location: str, embedder: Embedder
) -> PostingIndex:
    """Return the index's posting lists, building them if missing. Later syncs maintain them."""
    return _build_search_store(open_index_table(spark, location, embedder), "postings")


def list_refused_chunks(
    spark: SparkSession, location: str, embedder: Embedder
) -> DataFrame:
    """Return the key and `refusal` for rows of a resumable index whose text the embedder rejected.

    These rows are stored with a zero vector, which never matches a query.
    """
    index = open_index(spark, location, embedder)
    vector_cache = StoredTable(
        spark, _vector_cache_path(open_index_table(spark, location, embedder), embedder)
    )
    refusals = measure(vector_cache.read().select("text_hash", "refusal").dropna())
    return skew_lookup_join(index.rows, refusals, ["text_hash"]).select(
        *index.key, "refusal"
    )


def search_index(
    spark: SparkSession,
    location: str,
    embedder: Embedder,
    text: str,
    k: int = DEFAULT_K,
    approximate: bool = False,
) -> tuple[str, DataFrame]:
    """Open the stored index; return its name and a preview of the `k` chunks nearest to `text`."""
    index = open_index(spark, location, embedder)
    return index.name, preview_hits(
        similarity_search(index, text, k, approximate=approximate)
    )


def open_index_table(
    spark: SparkSession, location: str, embedder: Embedder
) -> StoredTable:
    """Return the index's backing table after validating that it exists and matches `embedder`."""
    table = StoredTable(spark, location)
    if not table.exists:
        raise FileNotFoundError(f"no finished index at {location}")
    embedder_id = table.properties["embedder_id"]
    width = table.properties["width"]
    if (embedder_id, width) != (embedder.embedder_id, embedder.width):
        raise ValueError(
            f"the index at {location} needs the embedder {embedder_id} ({width} wide)"
        )
    return table


def sync_index(
    feed: DataFrame, location: str, embedder: Embedder, feed_version: int | None = None
) -> VectorIndex:
    """Merge a change feed into the index and return the reloaded index.

    Only changes newer than a key's stored version are applied, so any part of a feed can be
    replayed in any order. Only texts missing from the index are embedded, and only changed rows are
    written. A small feed reads only the pages near its keys and text hashes. Staged data is
    released when the sync ends, so it does not accumulate over a long series of syncs.
    """
    spark = feed.sparkSession
    with passing_stages(spark):
        _apply_feed(
            feed, open_index_table(spark, location, embedder), embedder, feed_version
        )
    return open_index(spark, location, embedder)


def _apply_feed(
    feed: DataFrame, table: StoredTable, embedder: Embedder, feed_version: int | None
) -> None:
    (key,), text, columns = (
        table.key,
        table.properties["text"],
        table.properties["columns"],
    )
    incoming = materialize(
        get_latest_changes(feed, key).select(
            *dict.fromkeys([*columns, text]),
            col("commit_version").cast("long"),
            is_delete().alias("deleted"),
            text_hash(coalesce(text, lit(""))).alias("text_hash"),
        )
    )
    existing = table.rows_for(incoming.select(key)).select(
        key, "commit_version", "text_hash"
    )
    is_newer = isnull("_held_version") | (col("commit_version") > col("_held_version"))
    changes = incoming.join(
        existing.toDF(key, "_held_version", "_held_hash"), key, "left"
    )
    changes = measure(changes.where(is_newer))
    progress = {} if feed_version is None else {"feed_version": feed_version}
    if not changes.rows:
        table.annotate(**progress)
        return

    hash_lookup = _get_or_create_hash_lookup(table)
    stores = _get_search_stores(table)
    upserts = changes.df.where(~col("deleted"))
    rows = skew_lookup_join(
        upserts,
        _resolve_embeddings(upserts, table, embedder),
        ["text_hash"],
        keys_like=incoming,
    )
    rows = rows.withColumn("embedder_id", lit(embedder.embedder_id))
    text_changed = col("deleted") | ~col("text_hash").eqNullSafe(col("_held_hash"))
    stale_rows = changes.df.where(text_changed & isnotnull("_held_hash"))
    if stores:
        rows = stage(rows)
        new_vectors = select_valid_vectors(rows.where(text_changed), key)
        for store in stores.values():
            store.sync(
                new_vectors,
                select_valid_vectors(table.rows_for(stale_rows.select(key)), key),
            )
    hash_lookup.upsert(
        upserts.where(text_changed).select(_hash_prefix("text_hash"), key),
        remove=stale_rows.select(_hash_prefix("_held_hash"), key),
    )
    rows = rows.select(*columns, *VECTOR_COLUMNS, *SYNC_COLUMNS, "deleted")
    tombstones = changes.df.where("deleted").select(key, "commit_version", "deleted")
    versions = {
        name: component.version
        for name, component in {**stores, "holders": hash_lookup}.items()
    }
    table.upsert(
        rows.unionByName(tombstones, allowMissingColumns=True), **versions, **progress
    )


def _resolve_embeddings(
    df: DataFrame, table: StoredTable, embedder: Embedder
) -> DataFrame:
    """Return text_hash, embedding and vector_source for each distinct text in `df`.

    The hash lookup supplies one key per already indexed text, and only those rows are fetched.
    """
    (key,), text = table.key, table.properties["text"]
    hash_matches = _get_or_create_hash_lookup(table).rows_for(
        df.select(_hash_prefix("text_hash"))
    )
    keys = materialize(hash_matches.groupBy("hash_prefix").agg(F.min(key).alias(key)))
    existing_embeddings = materialize(
        table.rows_for(keys.select(key)).select("text_hash", "embedding")
    )
    distinct_texts = df.select("text_hash", text).dropDuplicates(["text_hash"])
    embed = _choose_embed_function(table, embedder, table.properties["resumable"])
    new_embeddings = embed(
        distinct_texts.join(existing_embeddings, "text_hash", "left_anti"),
        text,
        embedder,
    ).drop(text)
    return existing_embeddings.withColumn("vector_source", lit("reused")).unionByName(
        new_embeddings.withColumn("vector_source", lit("embedded"))
    )


def _get_or_create_hash_lookup(table: StoredTable) -> StoredTable:
    """Return the hash_prefix-to-key lookup, range-partitioned by prefix, creating it if missing."""
    location = f"{table.location}/holders"
    version = table.properties.get("holders", 0)
    key = ["hash_prefix", *table.key]
    hash_lookup = StoredTable(table.spark, location, key, key, version, ranged=True)
    if not hash_lookup.exists:
        rows = (
            table.read()
            .where(~col("deleted"))
            .select(_hash_prefix("text_hash"), *table.key)
        )
        hash_lookup.replace(rows)
        table.annotate(holders=hash_lookup.version)
    return hash_lookup


def _hash_prefix(hash_col: str) -> Column:
    hex_prefix = substring(hash_col, 1, _PREFIX_DIGITS)
    return conv(hex_prefix, 16, 10).cast("long").alias("hash_prefix")


def _get_search_stores(table: StoredTable) -> dict[str, CellStore | PostingStore]:
    return {
        name: store_cls(table.spark, f"{table.location}/{name}", table.properties[name])
        for name, store_cls in _SEARCH_STORES.items()
        if name in table.properties
    }


def _build_search_store(
    table: StoredTable, name: str, *build_args
) -> CellIndex | PostingIndex:
    if name not in table.properties:
        (key,), store = table.key, _SEARCH_STORES[name](
            table.spark, f"{table.location}/{name}"
        )
        store.build(select_valid_vectors(table.read(), key), key, *build_args)
        table.annotate(**{name: store.version})
    return _get_search_stores(table)[name].open()


def _choose_embed_function(
    table: StoredTable, embedder: Embedder, resumable: bool
) -> Callable[[DataFrame, str, Embedder], DataFrame]:
    if resumable or isinstance(embedder, HostedEmbedder):
        return partial(embed_resumably, location=_vector_cache_path(table, embedder))
    return embed_text


def _vector_cache_path(table: StoredTable, embedder: Embedder) -> str:
    return f"{table.location}/saved-vectors/{quote(embedder.embedder_id, safe='')}"
