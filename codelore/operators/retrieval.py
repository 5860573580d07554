"""Search a vector index by text or by vector, and format the hits.

Hits contain hit_rank (1-based), score and the index key. Questions are deduplicated before the
search. A text rejected by the embedder has no hits.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nvl,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from codelore.functions.text import text_hash
from codelore.models import Embedder
from codelore.models.factories import may_reject_texts
from codelore.operators.approximate import Effort, retrieve_approx
from codelore.operators.changes import build_validity_periods
from codelore.operators.index import VectorIndex, embed_text, vector_space_id
from codelore.operators.materialize import gauge, materialize
from codelore.operators.neighbours import nearest, with_item_columns
from codelore.operators.postings import search_postings
from codelore.operators.pruning import retrieve_pruned
from codelore.operators.skew import build_key_filter, skew_lookup_join
from codelore.schemas import CHUNK_COLUMNS

DEFAULT_K = 3
RETRIEVED_COLUMNS = ("file_name", "file_path", "chunk_no", "chunk_text")

# Maps distinct (text_key, question) rows to text_key, hit_rank, score and passage. If the embedder
# can reject texts, it also returns `refusal`, set on one row without a hit per rejected text.
Retriever = Callable[[DataFrame], DataFrame]


def similarity_search(
    index: VectorIndex,
    text: str,
    k: int = DEFAULT_K,
    columns: Sequence[str] = RETRIEVED_COLUMNS,
    metric: str = "cosine",
    approximate: bool = False,
) -> DataFrame:
    """Return the `k` rows nearest to a single text, in rank order, with the requested columns.

    See `retrieve` for `approximate`. Raises a `ValueError` if the embedder rejects the text.
    """
    query = index.rows.sparkSession.range(1, numPartitions=1).toDF("text_key")
    query, rejected = _embedded(
        query.withColumn("text", lit(text)), "text", index.embedder
    )
    for row in () if rejected is None else rejected.collect():
        raise ValueError(f"the embedder refused the text: {row.refusal}")
    hits = _search(query, index, k, columns, metric, approximate)
    return hits.drop("text_key", "metric").orderBy("hit_rank").limit(k)


def preview_hits(hits: DataFrame, max_chars: int = 50) -> DataFrame:
    """Return each hit's rank, source, truncated text and score for display."""
    preview = substring("chunk_text", 1, max_chars).alias("preview")
    return hits.select("hit_rank", "row_no", "file_name", "chunk_no", preview, "score")


def retrieve(
    questions: DataFrame,
    index: VectorIndex,
    text_col: str = "question",
    k: int | str = DEFAULT_K,
    columns: Sequence[str] = RETRIEVED_COLUMNS,
    metric: str = "cosine",
    approximate: bool = False,
) -> DataFrame:
    """Join each row of `questions` with its hits; `k` is a number or a column name.

    Rows with null text have no hits. The search is exact unless `approximate` is set, which
    requires the cosine metric and an index with cells or posting lists.
    """
    query_cols = [text_col] if isinstance(k, int) else [k, text_col]
    valid_questions = questions.dropna(subset=query_cols)
    key = text_key(concat_ws(":", *query_cols))
    queries = valid_questions.select(*query_cols).distinct().withColumn("text_key", key)
    queries, _ = _embedded(queries, text_col, index.embedder)
    hits = _search(queries, index, k, columns, metric, approximate)
    return skew_lookup_join(
        valid_questions.withColumn("text_key", key), hits, ["text_key"]
    ).drop("text_key", "metric")


def text_key(text: Column | str) -> Column:
    """Hash a text of any length to a short binary key."""
    return unhex(text_hash(text))


def with_passage_struct(
    hits: DataFrame,
    key_col: str = "row_no",
    text_col: str = "chunk_text",
    uri_col: str = "file_path",
    metadata: Sequence[str] = (),
) -> DataFrame:
    """Add a `passage` struct that maps hit columns to the fields id, text and doc_uri."""
    fields = [
        col(key_col).alias("id"),
        col(text_col).alias("text"),
        col(uri_col).alias("doc_uri"),
    ]
    if metadata:
        fields.append(struct(*metadata).alias("metadata"))
    return hits.withColumn("passage", struct(*fields))


def collect_passages(questions: DataFrame, hits: DataFrame, join_key: str) -> DataFrame:
    """Add `passages` to each question: its hits in rank order, or an empty array.

    Each element contains the hit's hit_rank, score and passage fields.
    """
    return _fill_null_passages(
        questions.join(_aggregate_passages(hits, join_key), join_key, "left")
    )


def exact_retriever(index: VectorIndex, k: int = DEFAULT_K) -> Retriever:
    """Return a retriever that finds the top `k` rows of `index` by cosine similarity."""
    return partial(_retrieve_passages, index=index, k=k, approximate=False)


def approximate_retriever(index: VectorIndex, k: int = DEFAULT_K) -> Retriever:
    """Return a retriever that reads only a few of the index's cells or posting lists."""
    return partial(_retrieve_passages, index=index, k=k, approximate=True)


def deduplicate_questions(df: DataFrame) -> DataFrame:
    """Return the distinct non-null questions in `df`, each with its text_key."""
    return (
        df.select("question")
        .dropna()
        .distinct()
        .withColumn("text_key", text_key("question"))
    )


def join_question_results(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join per-question results to `df`; rows with a null question get nulls."""
    keyed = df.withColumn("text_key", text_key("question"))
    return skew_lookup_join(keyed, results.drop("question"), ["text_key"], "left").drop(
        "text_key"
    )


def with_passages(df: DataFrame, retriever: Retriever) -> DataFrame:
    """Add the `passages` for each row's question, or an empty array if the question is null."""
    passages = _aggregate_passages(retriever(deduplicate_questions(df)), "text_key")
    return _fill_null_passages(join_question_results(df, passages))


def search_by_text(
    calls: DataFrame, index: VectorIndex, approximate: bool = False
) -> DataFrame:
    """Run logged text searches, each with its own num_results and result_columns.

    Columns that a call does not request are null in its hits. See `retrieve` for `approximate`.
    """
    requests = calls.select(
        "call_id",
        "query_text",
        coalesce("num_results", lit(DEFAULT_K)).alias("num_results"),
        coalesce("result_columns", lit(list(RETRIEVED_COLUMNS))).alias(
            "result_columns"
        ),
    )
    optional_cols = CHUNK_COLUMNS[1:]
    hits = retrieve(
        requests,
        index,
        "query_text",
        "num_results",
        optional_cols,
        approximate=approximate,
    )
    masked_cols = (
        when(array_contains("result_columns", c), col(c)).alias(c)
        for c in optional_cols
    )
    return hits.select("call_id", "hit_rank", "score", "row_no", *masked_cols)


def search_as_of(
    calls: DataFrame,
    chunks: DataFrame,
    change_feed: DataFrame,
    embedder: Embedder,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Run each text search against the chunk table as of the call's called_at.

    Each chunk version is embedded once, regardless of the number of commits and calls. Versions
    are sorted by validity period so that a call can skip whole groups that are not valid then.
    """
    queries = calls.where(isnotnull("query_text")).withColumnRenamed(
        "called_at", "as_of"
    )
    versions = build_validity_periods(chunks, change_feed).sortWithinPartitions(
        "valid_from", "valid_to"
    )
    versions = embed_text(materialize(versions), "chunk_text", embedder)
    # row_no is unique at any point in time, so the other key columns are only passed through.
    key_cols = ["row_no", "file_path", "chunk_no"]
    hits = nearest(
        embed_text(queries, "query_text", embedder),
        versions,
        "call_id",
        key_cols,
        k=k,
        by_time=True,
    )
    return hits.select("call_id", "hit_rank", *key_cols, "score")


def compare_metrics(
    queries: DataFrame,
    items: DataFrame,
    query_key: str,
    metrics: Sequence[str] = ("dot", "l2"),
    k: int = DEFAULT_K,
) -> DataFrame:
    """Search by `metrics` in one pass, setting also_by_cosine on hits that cosine also finds."""
    hits = retrieve_by_vector(queries, items, query_key, k, ["cosine", *metrics])
    is_cosine = col("metric") == "cosine"
    has_cosine_hit = bool_or(is_cosine).over(Window.partitionBy(query_key, "row_no"))
    return hits.withColumn("also_by_cosine", has_cosine_hit).where(~is_cosine)


def retrieve_by_vector(
    queries: DataFrame,
    items: DataFrame,
    query_key: str,
    k: int = DEFAULT_K,
    metrics: Sequence[str] = ("cosine",),
) -> DataFrame:
    """Run an exact search for vector queries; both inputs come from `select_valid_vectors`."""
    queries = queries.withColumn("spaces", array("space"))
    return nearest(queries, items, query_key, k=k, metrics=metrics, by_space=True)


def _passage_columns(index: VectorIndex) -> list[str]:
    """Return the passage columns: text, URI and any other `RETRIEVED_COLUMNS` in the index."""
    available_cols = (name for name in RETRIEVED_COLUMNS if name in index.rows.columns)
    return list(dict.fromkeys([index.text, index.uri, *available_cols]))


def _embedded(
    queries: DataFrame, text_col: str, embedder: Embedder
) -> tuple[DataFrame, DataFrame | None]:
    """Return the embedded queries and the rejected ones (None if the embedder never rejects)."""
    if not may_reject_texts(embedder):
        return embed_text(queries, text_col, embedder), None
    results = materialize(embed_text(queries, text_col, embedder, with_refusal=True))
    return (
        results.where(isnull("refusal")),
        results.select("text_key", "refusal").dropna(),
    )


def _search(
    queries: DataFrame,
    index: VectorIndex,
    k: int | str,
    columns: Sequence[str],
    metric: str = "cosine",
    approximate: bool = False,
) -> DataFrame:
    """Find hits for embedded queries using the index structure that scans the least data."""
    if metric != "cosine":
        index = replace(index, cells=None, postings=None)
    space = vector_space_id(lit(index.embedder.embedder_id), lit(index.embedder.width))
    queries = queries.withColumn("space", space)
    if approximate and index.postings:
        hits = search_postings(queries, index.postings, "text_key", k, index.effort)
    elif approximate and index.cells:
        hits = retrieve_approx(
            queries, index.cells, "text_key", k, Effort().times(index.effort)
        )
    elif approximate:
        raise ValueError(
            "approximate search needs an index prepared for it, and the cosine"
        )
    elif index.cells:
        hits = retrieve_pruned(queries, index.cells, "text_key", k)
    else:
        options = {"k": k, "columns": columns, "metrics": [metric]}
        return nearest(queries, index.rows, "text_key", index.key, **options)
    matched_items = build_key_filter(hits.select(*index.key))(index.rows)
    return with_item_columns(gauge(hits), matched_items, index.key, columns)


def _retrieve_passages(
    questions: DataFrame, index: VectorIndex, k: int, approximate: bool
) -> DataFrame:
    queries, rejected = _embedded(questions, "question", index.embedder)
    hits = _search(queries, index, k, _passage_columns(index), approximate=approximate)
    passages = with_passage_struct(
        hits, index.key[0], index.text, index.uri, _passage_columns(index)[2:]
    )
    return (
        passages
        if rejected is None
        else passages.unionByName(rejected, allowMissingColumns=True)
    )


def _aggregate_passages(hits: DataFrame, group_key: str) -> DataFrame:
    passage = when(isnotnull("hit_rank"), struct("hit_rank", "score", "passage.*"))
    refusal_aggs = (
        [F.max("refusal").alias("refusal")] if "refusal" in hits.columns else []
    )
    return hits.groupBy(group_key).agg(
        sort_array(collect_list(passage)).alias("passages"), *refusal_aggs
    )


def _fill_null_passages(df: DataFrame) -> DataFrame:
    return df.withColumn("passages", nvl("passages", array()))
