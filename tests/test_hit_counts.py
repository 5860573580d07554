"""Tests for cell index and posting list search with a per-query top-k."""

import numpy as np

from codelore.models import HashEmbedder
from codelore.operators.approximate import retrieve_approx
from codelore.operators.matrices import unit_rows
from codelore.operators.pruning import retrieve_pruned
from codelore.plans.cell_store import CellStore
from codelore.queries.search import search_by_text_approx
from codelore.sources.tables import read_tables
from tests.building import make_df, collect_sorted_tuples
from tests.comparing import data_dir
from tests.test_neighbours import brute_force_search, make_random_queries_and_items


def test_cell_search_respects_per_query_k(spark, location):
    queries, items = make_random_queries_and_items(5, 42, 300)
    for row in queries + items:
        row["space"] = len(row["embedding"])
    for row, k in zip(queries, [None, -1, 0, 1, 3, 25, 10_000] * 6):
        row |= {"k": max(k or 0, 0), "wanted": k, "spaces": [row["space"]], "as_of": 1}
    vector_schema = "embedding array<float>, space long"
    index = CellStore(spark, location).build(
        make_df(spark, f"row_no long, {vector_schema}", items)
    )
    queries_df = make_df(spark, f"query long, wanted int, {vector_schema}", queries)

    exact_hits = collect_sorted_tuples(
        retrieve_pruned(queries_df, index, "query", "wanted").drop("metric")
    )
    assert [(query, *hit) for query, _, *hit in exact_hits] == brute_force_search(
        queries, items, "cosine"
    )
    approx_hits = collect_sorted_tuples(
        retrieve_approx(queries_df, index, "query", "wanted").drop("metric")
    )
    assert [hit[:2] for hit in approx_hits] == [hit[:2] for hit in exact_hits]
    fixed_k_hits = retrieve_approx(
        queries_df.where("wanted = 3"), index, "query", 3
    ).drop("metric")
    assert collect_sorted_tuples(fixed_k_hits) == [
        hit for hit in approx_hits if queries[hit[0]]["k"] == 3
    ]


def test_text_search_meets_recall_target_for_small_and_large_k(spark):
    data_path = data_dir("sf0.1")
    embedder = HashEmbedder()
    calls, chunks = read_tables(spark, data_path, "search_calls", "code_chunks")
    calls = (
        calls.dropna(subset="query_text")
        .fillna(3, "num_results")
        .where("num_results > 0")
    )
    call_ids, k_values, texts = zip(
        *collect_sorted_tuples(calls, "call_id", "num_results", "query_text")
    )
    text_batches = list(texts), chunks.toArrow()["chunk_text"].to_pylist()
    similarities = np.sort(
        np.inner(*(unit_rows(embedder.embed(batch)) for batch in text_batches))
    )
    kth_scores = similarities[np.arange(len(call_ids)), -np.array(k_values)]

    hits = collect_sorted_tuples(
        search_by_text_approx(spark, data_path), "call_id", "hit_rank", "score"
    )
    expected_ranks = [
        (call_id, rank + 1)
        for call_id, k in zip(call_ids, k_values)
        for rank in range(k)
    ]
    assert [hit[:2] for hit in hits] == expected_ranks
    is_top_k = (
        np.array([score for *_, score in hits]) >= kth_scores.repeat(k_values) - 1e-6
    )
    is_large_k = np.repeat(k_values, k_values) > 3
    assert is_top_k[~is_large_k].mean() >= 0.9 and is_top_k[is_large_k].mean() >= 0.9
