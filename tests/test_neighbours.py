"""Tests comparing the nearest-neighbour join and its per-task scoring with brute-force search."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codelore.models import HashEmbedder
from codelore.operators import scoring
from codelore.operators.matrices import to_matrix, to_packed, unit_rows
from codelore.operators.neighbours import nearest
from codelore.operators.scoring import METRICS, best_matches
from tests.building import at, make_df, collect_sorted_tuples
from tests.measuring import work_done


def score(left: list[float], right: list[float], metric: str) -> float:
    value = -math.dist(left, right) if metric == "l2" else math.sumprod(left, right)
    if metric == "cosine" and value:
        value /= math.sqrt(math.sumprod(left, left) * math.sumprod(right, right))
    return float(Decimal(value).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def brute_force_search(
    queries: list[dict], items: list[dict], metric: str
) -> list[tuple]:
    hits = []
    for query in queries:
        ranked = sorted(
            (-score(query["embedding"], item["embedding"], metric), item["row_no"])
            for item in items
            if item["space"] in query["spaces"]
            and len(item["embedding"]) == len(query["embedding"])
            and item["valid_from"] <= query["as_of"] < item["valid_to"]
        )
        hits += [
            (query["query"], row_no, -neg_score)
            for neg_score, row_no in ranked[: query["k"]]
        ]
    return hits


def make_random_queries_and_items(
    seed: int, num_queries: int, num_items: int
) -> tuple[list[dict], list[dict]]:
    """Generate queries and items with many duplicate, near-duplicate and zero vectors.

    Vectors have 2 or 6 dimensions. Items span three spaces and several validity periods.
    """
    rng = np.random.default_rng(seed)
    base_vectors = np.vstack([np.zeros(6), rng.normal(size=(5, 6))])

    def sample_vector() -> list[float]:
        noise = rng.choice([0, 0, 1e-7, 1e-3, 1]) * rng.normal(size=6)
        vector = (rng.choice(base_vectors) + noise) * rng.choice([1, 1, 1e-3, 50])
        return vector.astype(np.float32).tolist()[: rng.choice([6, 6, 6, 2])]

    def sample_int(*choices: int) -> int:
        return int(rng.choice(choices))

    return [
        {
            "query": n,
            "embedding": sample_vector(),
            "k": sample_int(1, 3, 3, 8),
            "as_of": sample_int(0, 1, 2),
        }
        | {"spaces": rng.permutation(4)[: sample_int(0, 1, 3)].tolist()}
        for n in range(num_queries)
    ], [
        {
            "row_no": int(n),
            "embedding": sample_vector(),
            "space": sample_int(0, 0, 0, 1, 2),
        }
        | {"valid_from": sample_int(0, 0, 1), "valid_to": sample_int(2, 3, 3)}
        for n in rng.permutation(num_items)
    ]


def run_task(
    queries: list[dict], items: list[dict], metric: str, batch_size: int
) -> list[tuple]:
    batches = pa.Table.from_pylist(items).to_batches(batch_size)
    matches = best_matches(pa.Table.from_pylist(queries), batches, ["row_no"], [metric])
    rows = sorted(
        (r["query"], -r["score"], r["row_no"]) for b in matches for r in b.to_pylist()
    )
    return [
        (query_id, row_no, -neg_score)
        for query in queries
        for query_id, neg_score, row_no in [r for r in rows if r[0] == query["query"]][
            : query["k"]
        ]
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.sampled_from(METRICS), st.sampled_from([3, 70, 1000]))
def test_task_matches_brute_force_for_any_batch_size(seed, metric, batch_size):
    queries, items = make_random_queries_and_items(seed, 25, 300)
    assert run_task(queries, items, metric, batch_size) == brute_force_search(
        queries, items, metric
    )


def test_large_candidate_lists_produce_exact_results(monkeypatch):
    monkeypatch.setattr(scoring, "_LONG_SHORTLIST", 2)
    monkeypatch.setattr(scoring, "_ROUGH_SCORES_AT_ONCE", 500)
    queries, items = make_random_queries_and_items(1, 40, 400)
    assert run_task(queries, items, "cosine", 150) == brute_force_search(
        queries, items, "cosine"
    )


@pytest.mark.parametrize("metric", METRICS)
def test_sparse_query_scoring_matches_brute_force(metric):
    rng = np.random.default_rng(2)

    def make_vectors(count: int, word_limit: int) -> list:
        texts = (rng.integers(300, size=rng.integers(word_limit)) for _ in range(count))
        return (
            HashEmbedder().embed([" ".join(map(str, text)) for text in texts]).tolist()
        )

    query_fields = {"k": 3, "spaces": [0], "as_of": 0}
    item_fields = {"space": 0, "valid_from": 0, "valid_to": 1}
    queries = [
        {"query": n, "embedding": v, **query_fields}
        for n, v in enumerate(make_vectors(30, 6))
    ]
    items = [
        {"row_no": n, "embedding": v, **item_fields}
        for n, v in enumerate(make_vectors(700, 50))
    ]
    assert run_task(queries, items, metric, 1000) == brute_force_search(
        queries, items, metric
    )


def test_scores_round_half_away_from_zero():
    left = np.array([[1.0], [-1.0]])
    right = np.full((2, 1), 1 / 128)
    assert scoring.exact_scores(left, right, "dot").tolist() == [0.007813, -0.007813]


@pytest.mark.parametrize("spaces_are_cells", [False, True])
def test_join_matches_brute_force(spark, any_size, configure, spaces_are_cells):
    configure({"tileBytes": 4000})
    queries, items = make_random_queries_and_items(7, 60, 300)
    validity_columns = "valid_from", "valid_to"
    queries_df = make_df(
        spark,
        "query long, embedding array<float>, k int, spaces array<long>, as_of timestamp",
        [query | {"as_of": at(query["as_of"])} for query in queries],
    )
    items_df = make_df(
        spark,
        "row_no long, embedding array<float>, space long, valid_from timestamp, valid_to timestamp",
        [
            item | {column: at(item[column]) for column in validity_columns}
            for item in items
        ],
    )
    hits = nearest(
        queries_df,
        items_df,
        "query",
        k="k",
        columns=["space"],
        metrics=METRICS,
        by_space=True,
        by_time=True,
        spaces_are_cells=spaces_are_cells,
    )
    actual = collect_sorted_tuples(
        hits, "metric", "query", "hit_rank", "row_no", "score"
    )
    expected = [
        (metric, *hit)
        for metric in METRICS
        for hit in brute_force_search(queries, items, metric)
    ]
    assert [
        (metric, query, row_no, value) for metric, query, _, row_no, value in actual
    ] == expected


def test_multiple_query_blocks_do_not_shuffle_items(spark, configure):
    vectors = np.random.default_rng(0).normal(size=(4000, 256)).astype(np.float32)
    items = make_df(spark, "row_no long, embedding array<float>", enumerate(vectors))
    queries = items.where("row_no < 40").withColumnRenamed("row_no", "id")
    single_block_hits = collect_sorted_tuples(nearest(queries, items, "id"))
    configure({"broadcastBytes": 0, "tileBytes": 10_000})
    with work_done(spark) as metrics:
        assert collect_sorted_tuples(nearest(queries, items, "id")) == single_block_hits
    assert metrics["shuffleWriteBytes"] < vectors.nbytes / 20


def test_empty_queries_or_items_return_no_hits(spark, any_size):
    df = make_df(spark, "row_no long, id long, embedding array<float>", [(1, 1, [1.0])])
    assert nearest(df, df.limit(0), "id").isEmpty()
    assert nearest(df.limit(0), df, "id").isEmpty()


def test_rejects_invalid_arguments(spark):
    df = make_df(spark, "row_no long, id long, embedding array<float>", [])
    with pytest.raises(ValueError, match="at least 1"):
        nearest(df, df, "id", k=0)
    with pytest.raises(ValueError, match="metrics must be"):
        nearest(df, df, "id", metrics=["manhattan"])


def test_quantization_preserves_vector_direction():
    large_vectors = np.random.default_rng(0).normal(size=(50, 64)) * 1e30
    vectors = np.vstack([large_vectors, np.zeros(64), np.ones(64), np.eye(64)])
    packed = to_packed(vectors)
    assert {len(vector) for vector in packed} == {64 + 8}
    restored = to_matrix(pa.array(packed))
    assert (
        np.abs(restored - unit_rows(vectors)).max() < 0.003 and not restored[50].any()
    )


@pytest.mark.parametrize("width", [3, 48, 64, 1024])
def test_quantization_error_is_below_one_percent_for_near_one_hot_vectors(width):
    vectors = np.vstack(
        [np.eye(width) + offset for offset in (0, 0.0019, -0.0019, 0.01)]
    )
    restored = unit_rows(to_matrix(pa.array(to_packed(vectors))))
    assert np.linalg.norm(restored - unit_rows(vectors), axis=1).max() < 0.01
