"""Tests for search memory usage, output size and shuffle volume as queries and items scale."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit

from codelore.models import HashEmbedder
from codelore.operators import cells, neighbours, postings, scoring
from codelore.operators.index import _embed_batch
from codelore.operators.materialize import gauge
from codelore.operators.matrices import to_lists, to_sparse
from codelore.operators.neighbours import nearest
from codelore.operators.scoring import METRICS, best_matches, exact_scores
from tests.building import make_df, collect_sorted_tuples
from tests.measuring import measure_released_memory_fraction, work_done


def make_query_and_item_tables(
    query_vectors: np.ndarray, item_vectors: np.ndarray
) -> tuple[pa.Table, pa.Table]:
    queries = {
        "query": np.arange(len(query_vectors)),
        "embedding": to_lists(query_vectors),
    }
    queries |= {
        "k": np.full(len(query_vectors), 3),
        "spaces": [[0]] * len(query_vectors),
    }
    items = {
        "row_no": np.arange(len(item_vectors)),
        "embedding": to_lists(item_vectors),
    }
    return pa.table(queries), pa.table(
        items | {"space": np.zeros(len(item_vectors), np.int64)}
    )


def make_dense_vectors(count: int, dim: int = 16) -> np.ndarray:
    rng = np.random.default_rng(count)
    scales = rng.choice([0, 0.01, 1, 1, 1, 1, 30], size=(count, 1))
    return (rng.normal(size=(count, dim)) * scales).astype(np.float32)


def make_count_vectors(count: int, max_words: int) -> np.ndarray:
    """Return hashed term counts for random texts, some of which are empty or repeat one word."""
    rng = np.random.default_rng(count)
    text_specs = zip(
        rng.choice([1, 30, 900], count), rng.integers(max_words, size=count)
    )
    texts = [
        " ".join(map(str, rng.integers(vocab_size, size=size)))
        for vocab_size, size in text_specs
    ]
    return HashEmbedder().embed(texts).astype(np.float32)


def collect_emitted_hits(
    queries: pa.Table, items: pa.Table, metrics=METRICS
) -> list[tuple]:
    hit_batches = best_matches(queries, items.to_batches(700), ["row_no"], metrics)
    rows = (row for batch in hit_batches for row in batch.to_pylist())
    return sorted(
        (row["metric"], row["query"], -row["score"], row["row_no"]) for row in rows
    )


def compute_exact_hits(
    query_vectors: np.ndarray,
    item_vectors: np.ndarray,
    is_visible=lambda query, row: True,
) -> list[tuple]:
    hits = []
    for metric in METRICS:
        for query, vector in enumerate(query_vectors):
            scores = exact_scores(
                np.tile(vector, (len(item_vectors), 1)), item_vectors, metric
            )
            candidates = (
                (metric, query, -s, row)
                for row, s in enumerate(scores)
                if is_visible(query, row)
            )
            hits += sorted(candidates)[:3]
    return sorted(hits)


def test_task_emits_only_top_k_hits_for_all_metrics():
    query_vectors = make_dense_vectors(30)
    item_vectors = make_dense_vectors(2000)
    assert collect_emitted_hits(
        *make_query_and_item_tables(query_vectors, item_vectors)
    ) == compute_exact_hits(query_vectors, item_vectors)


def test_queries_exceeding_block_size_are_split_across_tasks(spark, monkeypatch):
    def checked_best_matches(queries, *args, **kwargs):
        assert len(queries) <= 40
        return best_matches(queries, *args, **kwargs)

    vectors = [*make_dense_vectors(150), *np.rint(make_dense_vectors(150, 3))]
    items_df = make_df(spark, "row_no long, embedding array<float>", enumerate(vectors))
    queries_df = items_df.withColumnRenamed("row_no", "id")
    expected = collect_sorted_tuples(
        nearest(queries_df, items_df, "id", metrics=METRICS)
    )
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(neighbours, "_CANDIDATES_PER_WAVE", 500)
    monkeypatch.setattr(neighbours, "best_matches", checked_best_matches)
    assert (
        collect_sorted_tuples(nearest(queries_df, items_df, "id", metrics=METRICS))
        == expected
    )


def test_task_emits_only_hits_valid_as_of_query_time():
    query_vectors = make_count_vectors(30, 12)
    item_vectors = make_count_vectors(2000, 100)
    queries, items = make_query_and_item_tables(query_vectors, item_vectors)
    valid_from = np.arange(len(item_vectors)) % 25
    queries = queries.append_column("as_of", queries["query"])
    items = items.append_column("valid_from", [valid_from]).append_column(
        "valid_to", [valid_from + 3]
    )
    expected = compute_exact_hits(
        query_vectors, item_vectors, lambda as_of, row: 0 <= as_of - valid_from[row] < 3
    )
    assert collect_emitted_hits(queries, items) == expected


def test_scoring_prunes_item_groups_not_valid_at_query_time(monkeypatch):
    query_vectors = make_count_vectors(30, 12)
    item_vectors = make_count_vectors(2100, 100)
    queries, items = make_query_and_item_tables(query_vectors, item_vectors)
    valid_from = np.arange(len(item_vectors)) // 700 * 10
    queries = queries.append_column("as_of", queries["query"])
    items = items.append_column("valid_from", [valid_from]).append_column(
        "valid_to", [valid_from + 10]
    )
    pair_counts = []
    rough_cosines = scoring._QueryBatch.rough_cosines

    def spy_rough_cosines(self, rows, group, thresholds):
        pair_counts.append(len(rows) * len(group.lengths))
        return rough_cosines(self, rows, group, thresholds)

    monkeypatch.setattr(scoring._QueryBatch, "rough_cosines", spy_rough_cosines)
    expected = compute_exact_hits(
        query_vectors,
        item_vectors,
        lambda as_of, row: 0 <= as_of - valid_from[row] < 10,
    )
    assert collect_emitted_hits(queries, items) == expected
    assert sum(pair_counts) <= len(query_vectors) * 700


def measure_peak_bytes(batches) -> int:
    tracemalloc.start()
    try:
        sum(map(len, batches))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_nearest_cell_search_uses_bounded_memory_with_many_centroids():
    points, centroids = (
        np.float64(make_dense_vectors(count)) for count in (5000, 2000)
    )
    assert (
        measure_peak_bytes(
            cells._find_nearest_cells(points, np.arange(2000), centroids, True, 32)
        )
        < 16 << 20
    )


def test_term_count_scoring_uses_bounded_memory_with_many_queries():
    queries, items = make_query_and_item_tables(
        make_count_vectors(4000, 60), make_count_vectors(512, 100)
    )
    group = scoring._ItemGroup(
        next(scoring.sort_item_batch(items.to_batches()[0], ["row_no"], 512))
    )
    query_batch = scoring._QueryBatch(queries)
    row_indices = np.argsort(query_batch.term_counts)
    assert (
        measure_peak_bytes(
            query_batch.rough_cosines(
                row_indices, group, np.full(len(row_indices), 0.9)
            )
        )
        < 2 << 20
    )


@pytest.mark.parametrize("most_words", [120, 400])
def test_term_count_scores_are_exact_beyond_byte_range(most_words):
    query_vectors = make_count_vectors(40, 90)
    item_vectors = make_count_vectors(1500, most_words)
    assert collect_emitted_hits(
        *make_query_and_item_tables(query_vectors, item_vectors)
    ) == compute_exact_hits(query_vectors, item_vectors)


def test_cell_search_does_not_shuffle_individual_items(spark, configure):
    vectors_df = make_df(
        spark,
        "row_no long, embedding array<float>",
        enumerate(make_count_vectors(4000, 100)),
    )
    items_df = vectors_df.withColumn("space", col("row_no") % 8)
    queries_df = items_df.where("row_no < 40").withColumnRenamed("row_no", "id")
    queries_df = queries_df.withColumn("spaces", array("space", col("space") + 3))
    search_options = {"by_space": True, "spaces_are_cells": True}
    expected = collect_sorted_tuples(
        nearest(queries_df, items_df, "id", **search_options)
    )
    configure({"broadcastBytes": 0, "tileBytes": 400_000})
    with work_done(spark) as task_metrics:
        assert (
            collect_sorted_tuples(nearest(queries_df, items_df, "id", **search_options))
            == expected
        )
    assert task_metrics["shuffleWriteRecords"] < 3000


def test_posting_list_search_uses_sparse_queries(spark, monkeypatch):
    vectors = make_count_vectors(200, 6)
    vectors_df = make_df(
        spark, "row_no long, embedding array<float>", enumerate(vectors)
    )
    postings_df = postings.build_postings(vectors_df, "row_no")
    index = postings.PostingIndex(postings_df, postings.compute_tier_sizes(postings_df))
    monkeypatch.setattr(postings, "nearest", lambda queries, *args, **kwargs: queries)
    assert (
        gauge(postings.search_postings(vectors_df, index, "row_no")).size
        < vectors.nbytes / 3
    )


def test_hot_cell_queries_are_split_across_tasks(spark, monkeypatch):
    def checked_best_matches(queries, *args, **kwargs):
        assert len(queries) <= 60
        return best_matches(queries, *args, **kwargs)

    vectors_df = make_df(
        spark,
        "row_no long, embedding array<float>",
        enumerate(make_dense_vectors(1000)),
    )
    items_df = vectors_df.withColumn("space", lit(7).cast("long"))
    queries_df = items_df.withColumn("spaces", array("space")).withColumnRenamed(
        "row_no", "id"
    )
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 35)
    monkeypatch.setattr(neighbours, "best_matches", checked_best_matches)
    assert (
        nearest(
            queries_df, items_df, "id", by_space=True, spaces_are_cells=True
        ).count()
        == 3000
    )


def test_large_query_set_is_not_collected_to_driver(spark, configure, monkeypatch):
    vectors = [*make_count_vectors(40, 20), *make_dense_vectors(40, 256)]
    items_df = make_df(spark, "row_no long, embedding array<float>", enumerate(vectors))
    queries_df = items_df.withColumnRenamed("row_no", "id")
    expected = collect_sorted_tuples(nearest(queries_df, items_df, "id"))
    configure({"broadcastBytes": 0, "spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    with monkeypatch.context() as patch:
        patch.setattr(
            type(queries_df), "toArrow", lambda _: pytest.fail("rows were collected")
        )
        hits_df = nearest(queries_df, items_df, "id")
    assert collect_sorted_tuples(hits_df) == expected


def test_task_peak_memory_is_below_twice_the_batch_size():
    item_vectors = make_count_vectors(10_000, 100)
    queries, items = make_query_and_item_tables(
        make_count_vectors(300, 12), item_vectors
    )
    hit_batches = best_matches(queries, items.to_batches(), ["row_no"], ["cosine"])
    assert measure_peak_bytes(hit_batches) < 2 * item_vectors.nbytes


def test_search_task_releases_unused_memory_at_start_and_end():
    queries, items = make_query_and_item_tables(
        make_dense_vectors(5), make_dense_vectors(20)
    )
    hit_batches = best_matches(queries, items.to_batches(), ["row_no"], ["cosine"])
    assert measure_released_memory_fraction(lambda: next(hit_batches)) > 0.7
    assert measure_released_memory_fraction(lambda: list(hit_batches)) > 0.7


def test_embedding_releases_memory_from_previous_batches():
    embedder = HashEmbedder()
    texts = pa.array(["some words", None, "some words"])
    assert (
        measure_released_memory_fraction(
            lambda: _embed_batch(embedder, embedder.width, texts)
        )
        > 0.7
    )


def test_building_postings_releases_memory_from_previous_batches():
    embeddings = to_lists(make_count_vectors(5, 10))
    assert (
        measure_released_memory_fraction(
            lambda: list(postings._iter_matrix_batches(embeddings))
        )
        > 0.7
    )


def test_single_query_block_is_compressed_before_collecting_to_driver(
    spark, configure, monkeypatch
):
    vectors = make_count_vectors(1200, 12)
    queries_df = make_df(
        spark,
        "id long, embedding array<float>",
        enumerate([*vectors, *make_dense_vectors(9)]),
    )
    items_df = queries_df.where("id < 20 or id > 1204").withColumnRenamed(
        "id", "row_no"
    )
    collected, to_arrow = [], type(queries_df).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    with monkeypatch.context() as patch:
        patch.setattr(type(queries_df), "toArrow", spy_to_arrow)
        hits_df = nearest(queries_df, items_df, "id")
    assert 0 < sum(table.nbytes for table in collected) < vectors.nbytes / 10
    configure({"broadcastBytes": 0})
    assert collect_sorted_tuples(hits_df) == collect_sorted_tuples(
        nearest(queries_df, items_df, "id")
    )


def test_small_count_vector_batches_are_coalesced_and_grouped_by_norm(monkeypatch):
    query_vectors = make_count_vectors(30, 12)
    item_vectors = make_count_vectors(4200, 100)
    norm_ranges = []
    rough_cosines = scoring._QueryBatch.rough_cosines

    def spy_rough_cosines(self, rows, group, thresholds):
        norm_ranges.append((group.longest, group.shortest))
        return rough_cosines(self, rows, group, thresholds)

    monkeypatch.setattr(scoring._QueryBatch, "rough_cosines", spy_rough_cosines)
    assert collect_emitted_hits(
        *make_query_and_item_tables(query_vectors, item_vectors)
    ) == compute_exact_hits(query_vectors, item_vectors)
    norm_bounds = np.ravel(norm_ranges).tolist()
    assert norm_bounds == sorted(norm_bounds, reverse=True)


def test_coalesced_count_vector_batches_are_bounded_and_preserve_all_items(monkeypatch):
    item_vectors = np.rint(3 * np.random.default_rng(0).normal(size=(3000, 64))).astype(
        np.float32
    )
    _, items = make_query_and_item_tables(item_vectors[:1], item_vectors)
    monkeypatch.setattr(scoring, "_POOL_BYTES", 50_000)
    coalesced = list(scoring.sort_item_batches(items.to_batches(100), ["row_no"], 3))
    assert 100 < max(map(len, coalesced)) < 50_000 / 64
    assert sorted(
        row for batch in coalesced for row in batch["row_no"].to_pylist()
    ) == [*range(3000)]


def test_terms_shared_across_queries_are_summed_once():
    texts = [f"where do we read the table t{n} ?" for n in range(60)]
    query_vectors = HashEmbedder().embed(texts).astype(np.float32)
    item_vectors = make_count_vectors(900, 400)
    queries, items = make_query_and_item_tables(query_vectors, item_vectors)
    assert scoring._QueryBatch(queries).term_counts.mean() < 3
    assert collect_emitted_hits(queries, items) == compute_exact_hits(
        query_vectors, item_vectors
    )


@pytest.mark.parametrize("form", [to_lists, to_sparse])
def test_only_vectors_exceeding_byte_range_fall_back_to_matmul(monkeypatch, form):
    query_vectors = make_count_vectors(30, 12)
    item_vectors = make_count_vectors(1400, 100)
    query_vectors[7] = item_vectors[900] = HashEmbedder().embed(
        ["again " * 200 + "and again"]
    )[0]
    queries, items = make_query_and_item_tables(query_vectors, item_vectors)
    queries = queries.set_column(1, "embedding", form(query_vectors))
    pair_counts = []
    score_by_matmul = scoring._QueryBatch._by_multiplying

    def spy_score_by_matmul(self, rows, group):
        pair_counts.append(len(rows) * len(group.lengths))
        return score_by_matmul(self, rows, group)

    monkeypatch.setattr(scoring._QueryBatch, "_by_multiplying", spy_score_by_matmul)
    assert collect_emitted_hits(queries, items) == compute_exact_hits(
        query_vectors, item_vectors
    )
    assert sum(pair_counts) <= len(query_vectors) + len(item_vectors)
