"""Queries that search the chunks by text or by vector."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from codelore.operators import approximate, chain, pruning, retrieval
from codelore.operators.cells import Centres, sample_evenly_spaced_vectors
from codelore.operators.chunking import chunk_documents
from codelore.operators.index import (
    build_transient_index,
    select_valid_vectors,
    select_embedder_vectors,
)
from codelore.operators.materialize import materialize, measure
from codelore.operators.skew import spread
from codelore.plans import indexing, tuning, vector_stores
from codelore.plans.cell_store import CellStore
from codelore.queries.defaults import (
    DEPLOYED_EMBEDDER,
    DEPLOYED_WIDTH,
    EMBEDDER,
    read_deployed_chunks,
    build_deployed_index,
    store_deployed_index,
)
from codelore.session import new_temp_path
from codelore.sources.tables import read_table, read_tables

_log = logging.getLogger(__name__)


def search_index(
    spark: SparkSession,
    data_dir: str,
    text: str = "What notebooks JOIN depot_registry ?",
) -> DataFrame:
    """Write and reload the index, then preview the three chunks nearest to `text`."""
    index_name, hits = indexing.search_index(
        spark, store_deployed_index(spark, data_dir), EMBEDDER, text
    )
    _log.info("searched the index %s", index_name)
    return hits


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged text search with its requested result count and columns."""
    calls = read_table(spark, data_dir, "search_calls")
    return retrieval.search_by_text(calls, build_deployed_index(spark, data_dir))


def search_by_text_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `search_by_text` by scanning only part of the stored posting lists per query."""
    calls = read_table(spark, data_dir, "search_calls")
    index_path = store_deployed_index(spark, data_dir, approximate=True)
    index = indexing.open_index(spark, index_path, EMBEDDER)
    return retrieval.search_by_text(calls, index, approximate=True)


def sync_and_search_index(
    spark: SparkSession, data_dir: str, first_sync: int = 24
) -> DataFrame:
    """Sync the stored index in two batches, then run an approximate search for each text query.

    The first batch applies commits through version `first_sync`, and the second applies the rest.
    """
    calls, feed = read_tables(spark, data_dir, "search_calls", "chunk_feed")
    index_path = store_deployed_index(spark, data_dir, approximate=True)
    in_first_sync = col("commit_version") <= first_sync
    for predicate in (in_first_sync, ~in_first_sync):
        indexing.sync_index(feed.where(predicate), index_path, EMBEDDER)
    index = indexing.open_index(spark, index_path, EMBEDDER)
    queries = calls.select("call_id", "query_text")
    result_cols = ["file_name", "chunk_no", "chunk_text"]
    hits = retrieval.retrieve(
        queries, index, "query_text", columns=result_cols, approximate=True
    )
    return hits.select("call_id", "hit_rank", "row_no", *result_cols, "score")


def tune_search_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and store the minimum effort at which approximate text search reaches 0.9 recall."""
    index_path = store_deployed_index(spark, data_dir, approximate=True)
    questions = read_table(spark, data_dir, "eval_questions")
    return tuning.tune_search_effort(questions, index_path, EMBEDDER)


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged text search against the chunk versions valid at its call time."""
    calls, feed = read_tables(spark, data_dir, "search_calls", "chunk_feed")
    return retrieval.search_as_of(
        calls, read_deployed_chunks(spark, data_dir), feed, EMBEDDER
    )


def retrieve_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three passages per evaluation question, with their ID, text and source."""
    questions = read_table(spark, data_dir, "eval_questions").select(
        "question_id", "question"
    )
    hits = retrieval.retrieve(questions, build_deployed_index(spark, data_dir))
    passages = retrieval.with_passage_struct(hits, metadata=["file_name", "chunk_no"])
    return passages.select("question_id", "hit_rank", "score", "passage")


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve context from the prose documents for each conversation's last message."""
    chunks = materialize(
        chunk_documents(spread(read_table(spark, data_dir, "documents")), "text")
    )
    index = build_transient_index(
        chunks, EMBEDDER, key=["doc_id", "chunk_no"], uri="doc_id"
    )
    questions = chain.get_last_turns(read_table(spark, data_dir, "conversations"))
    contexts = chain.retrieve_context(questions, retrieval.exact_retriever(index))
    return contexts.select("conv_id", col("passages.id").alias("doc_ids"), "context")


def retrieve_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three exact nearest neighbours for each search that has a query vector."""
    return retrieval.retrieve_by_vector(
        *_read_query_and_chunk_vectors(spark, data_dir), "call_id"
    ).drop("metric")


def retrieve_by_other_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by dot product and L2 distance, and compare the hits with the cosine results."""
    return retrieval.compare_metrics(
        *_read_query_and_chunk_vectors(spark, data_dir), "call_id"
    )


def retrieve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cell index and probe a few cells for each query's approximate top three hits."""
    calls, vectors = _read_query_and_chunk_vectors(spark, data_dir)
    index = CellStore(spark, new_temp_path(spark, "cell-index")).build(vectors)
    return approximate.retrieve_approx(calls, index, "call_id").drop("metric")


def retrieve_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cell index and run exact searches, pruning cells that cannot contain a hit."""
    calls, vectors = _read_query_and_chunk_vectors(spark, data_dir)
    index = CellStore(spark, new_temp_path(spark, "cell-index")).build(vectors)
    return pruning.retrieve_pruned(calls, index, "call_id").drop("metric")


def retrieve_requested_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact top-k vector search with cell pruning, using each query's requested k."""
    calls, vectors = _read_query_and_chunk_vectors(spark, data_dir)
    num_results = coalesce("num_results", lit(retrieval.DEFAULT_K)).alias("num_results")
    result_counts = read_table(spark, data_dir, "search_calls").select(
        "call_id", num_results
    )
    index = CellStore(spark, new_temp_path(spark, "cell-index")).build(vectors)
    hits = pruning.retrieve_pruned(
        calls.join(result_counts, "call_id"), index, "call_id", "num_results"
    )
    return hits.drop("metric")


def search_compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an index quantized to one byte per dimension and run each vector search against it."""
    calls, vectors = _read_query_and_chunk_vectors(spark, data_dir)
    quantized_index = vector_stores.create_compact_index(
        vectors, new_temp_path(spark, "compact-index")
    )
    return retrieval.retrieve_by_vector(calls, quantized_index, "call_id").drop(
        "metric"
    )


def probe_recall_curve(
    spark: SparkSession, data_dir: str, centres: DataFrame | None = None
) -> DataFrame:
    """Measure recall as a function of the number of cells probed.

    `centres` may be the centroid table written by `store_converged_cells`. It defaults to an evenly
    spaced sample of the chunk vectors.
    """
    raw_vectors = spread(read_table(spark, data_dir, "chunk_vectors"))
    vectors = materialize(
        select_embedder_vectors(
            raw_vectors, "row_no", DEPLOYED_EMBEDDER, DEPLOYED_WIDTH
        )
    )
    if centres is None:
        centres = sample_evenly_spaced_vectors(vectors, "row_no")
        centres = centres.withColumnsRenamed({"row_no": "cell", "embedding": "centre"})
    cell_centres = Centres(measure(centres), spherical=True)
    calls = _read_deployed_query_vectors(spark, data_dir)
    return approximate.probe_recall_curve(calls, vectors, cell_centres, "call_id")


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the logged searches into 20 topics and flag a representative search per topic."""
    calls = _read_deployed_query_vectors(spark, data_dir)
    topics_path = new_temp_path(spark, "topics")
    return vector_stores.store_topics(calls, "call_id", topics_path)


def _read_query_and_chunk_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    calls, raw_vectors = read_tables(spark, data_dir, "search_calls", "chunk_vectors")
    vectors = select_valid_vectors(spread(raw_vectors), "row_no")
    return select_valid_vectors(calls, "call_id", "query_vector"), vectors


def _read_deployed_query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = read_table(spark, data_dir, "search_calls")
    return select_embedder_vectors(
        calls, "call_id", DEPLOYED_EMBEDDER, DEPLOYED_WIDTH, "query_vector"
    )
