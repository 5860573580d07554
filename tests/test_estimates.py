"""Tests that approximate algorithms and trained models stay within their error bounds."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    input_file_name,
    lit,
    sequence,
    transform,
)

from codelore.operators import approximate, cells, chain
from codelore.operators.index import select_valid_vectors, select_embedder_vectors
from codelore.operators.matrices import unit_rows
from codelore.operators.retrieval import retrieve_by_vector
from codelore.plans import learning, vector_stores
from codelore.plans.cell_store import CellStore
from codelore.queries import (
    answering,
    evaluation,
    feedback,
    indexing,
    monitoring,
    search,
    traces,
)
from codelore.queries.defaults import CUTOFF
from codelore.queries.search_sql import RECALL_CURVE_SQL
from codelore.sources.stored_table import StoredTable
from codelore.sources.tables import read_table, read_tables
from tests import bounds
from tests.building import (
    make_arrow_table,
    at,
    body,
    make_chunk,
    make_df,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, data_dir, run_sql
from tests.measuring import work_done

QUERY_CASES = [
    (search.retrieve_approx, bounds.check_approximate_hits),
    (search.sync_and_search_index, bounds.check_hits_after_syncs),
    (indexing.grow_index_cells, bounds.check_growing_cells),
    (search.search_compact_index, bounds.check_compact_hits),
    (search.question_topics, bounds.check_topics),
    (indexing.train_index_cells, bounds.check_cells),
    (answering.answer_requests_approx, bounds.check_approximate_answers),
    (evaluation.fit_embedder, bounds.check_learned_hits),
    (feedback.predict_rejections, bounds.check_risks),
    (feedback.learn_passage_relevance, bounds.check_relevance),
    (monitoring.active_users_approx, bounds.check_user_estimates),
    (traces.step_latency_approx, bounds.check_latency_estimates),
]
# Relevant paths in the edge-case tables are assigned at random, so no embedder can retrieve them.
EDGE_DATA_QUERY_CASES = [
    pair for pair in QUERY_CASES if pair[0] is not evaluation.fit_embedder
]


@pytest.mark.parametrize(
    "query, check", QUERY_CASES, ids=[query.__name__ for query, _ in QUERY_CASES]
)
def test_query_within_bounds_on_standard_data(spark, query, check):
    data_path = data_dir("sf0.1")
    check(query(spark, data_path), data_path)


@pytest.mark.parametrize(
    "query, check",
    EDGE_DATA_QUERY_CASES,
    ids=[q.__name__ for q, _ in EDGE_DATA_QUERY_CASES],
)
def test_query_within_bounds_on_edge_case_data(spark, odd_tables, query, check):
    check(query(spark, odd_tables), odd_tables)


@pytest.fixture(scope="module")
def searchable(spark, tmp_path_factory):
    """Return the standard search calls, chunk vectors and their cell index reloaded from disk."""
    calls, chunk_vectors = read_tables(
        spark, data_dir("sf0.1"), "search_calls", "chunk_vectors"
    )
    items = select_valid_vectors(chunk_vectors, "row_no")
    location = str(tmp_path_factory.mktemp("cells"))
    CellStore(spark, location).build(items)
    index = CellStore(spark, location).open()
    return select_valid_vectors(calls, "call_id", "query_vector"), items, index


def test_probing_all_cells_matches_exact_search(searchable):
    calls, items, index = searchable
    assert_same_rows(
        approximate.retrieve_approx(
            calls, index, "call_id", effort=approximate.Effort(1e9, 100)
        ),
        retrieve_by_vector(calls, items, "call_id"),
    )


def test_each_query_scores_small_fraction_of_vectors(searchable):
    calls, _, index = searchable
    cell_sizes = Counter(dict(index.vectors.groupBy("cell").count().collect()))
    probes = approximate.select_probe_cells(
        calls, index.centres, 3, approximate.Effort()
    )
    fractions = [
        sum(cell_sizes[cell] for cell in call.cells) / cell_sizes.total()
        for call in probes.collect()
    ]
    assert np.mean(fractions) < 0.1 and max(fractions) < 0.3


def test_single_and_batched_queries_return_same_hits(searchable, configure):
    calls, _, index = searchable
    is_first_call = col("call_id") == calls.first().call_id
    single_hits = collect_sorted_tuples(
        approximate.retrieve_approx(calls.where(is_first_call), index, "call_id")
    )
    configure({"broadcastBytes": 0})
    batch_hits = collect_sorted_tuples(
        approximate.retrieve_approx(calls, index, "call_id").where(is_first_call)
    )
    assert single_hits == batch_hits and len(single_hits) == 3


def test_every_vector_space_is_partitioned_and_single_query_scans_few_rows(
    spark, location
):
    embedding = transform(sequence(lit(1), lit(32)), lambda n: F.hash("id", n) / 2**31)
    vectors = spark.range(54_000).select(
        col("id").alias("row_no"),
        embedding.cast("array<float>").alias("embedding"),
        (col("id") % 18).alias("space"),
    )
    index = CellStore(spark, location).build(vectors)
    cell_counts = index.vectors.groupBy("space").agg(count_distinct("cell")).collect()
    assert len(cell_counts) == 18 and all(count > 100 for _, count in cell_counts)
    call = make_df(
        spark, "call_id long, embedding array<float>, space long", [vectors.first()]
    )
    with work_done(spark) as metrics:
        hits = approximate.retrieve_approx(
            call, index, "call_id", effort=approximate.Effort(0)
        )
    assert collect_sorted_tuples(hits, "hit_rank", "row_no")[0] == (1, 0)
    assert metrics["inputRecords"] - index.centres.table.rows < 54_000 / 10


def test_frequent_short_questions_stay_within_error_bound(spark, tmp_path):
    data_path = Path(data_dir("sf0.1"))
    for source in data_path.glob("*.parquet"):
        if source.stem != "chat_requests":
            (tmp_path / source.name).symlink_to(source)
    logged_requests, chunks = read_tables(
        spark, str(data_path), "chat_requests", "code_chunks"
    )
    questions = sorted(
        {row.question for row in chain.get_valid_questions(logged_requests).collect()}
    )
    short_questions = sorted(questions, key=len)[:50]
    rare_questions = [row.chunk_text for row in chunks.take(300)]
    requests = [
        (n, None, None, at(0), body(text))
        for n, text in enumerate(short_questions * 60 + rare_questions)
    ]
    pq.write_table(
        make_arrow_table("chat_requests", requests), tmp_path / "chat_requests.parquet"
    )
    answers = answering.answer_requests_approx(spark, str(tmp_path))
    bounds.check_approximate_answers(answers, str(tmp_path))


def test_trained_index_is_partitioned_by_cell_and_improves_recall(spark, location):
    data_path = data_dir("sf0.01")
    vectors = select_embedder_vectors(
        read_table(spark, data_path, "chunk_vectors"), "row_no", "dense-v2", 64
    )
    stored_vectors = vector_stores.store_converged_cells(vectors, location)
    files = stored_vectors.where("cell = 3").select(input_file_name().alias("file"))
    assert {name.split("/")[-2] for name, in collect_sorted_tuples(files)} == {"cell=3"}
    centroids = StoredTable(spark, f"{location}/centres").read()
    trained, baseline = (
        search.probe_recall_curve(spark, data_path, c).first()
        for c in (centroids, None)
    )
    assert trained.recall > baseline.recall


def test_recall_curve_is_unchanged_when_centroids_exceed_memory_limit(spark, configure):
    configure({"centreBytes": 3000})
    data_path = data_dir("sf0.01")
    assert_same_rows(
        search.probe_recall_curve(spark, data_path),
        run_sql(RECALL_CURVE_SQL, data_path),
    )


def test_kmeans_raises_when_not_converged(searchable, monkeypatch):
    monkeypatch.setattr(cells, "_HOPELESS_PASSES", 1)
    vectors = searchable[1].where("size(embedding) = 64")
    with pytest.raises(RuntimeError, match="not settled"):
        cells.fit_kmeans_cells(vectors, "row_no")


def test_fitted_embedder_round_trips_and_handles_unseen_words(spark, location):
    texts = ["the rare_name", "the café", "the"]
    chunks = make_df(
        spark, "code_chunks", [make_chunk(n, text) for n, text in enumerate(texts)]
    )
    fitted = learning.fit_embedder(chunks, location, width=128)
    loaded = learning.load_embedder(spark, location)
    assert loaded.embedder_id == fitted.embedder_id
    vectors = loaded.embed(["the", "rare_name", "x.rare_name", "café", "never seen ?"])
    common, rare, dotted, accented, unseen = vectors
    assert np.linalg.norm(rare) > np.linalg.norm(common) > 0 and accented.any()
    assert (
        np.array_equal(rare, dotted)
        and not unseen.any()
        and not loaded.embed([""]).any()
    )


def test_vocabulary_exceeding_memory_limit_shares_buckets(spark, location, configure):
    configure({"centreBytes": 200})
    chunks = make_df(
        spark, "code_chunks", [make_chunk(n, f"term{n}") for n in range(300)]
    )
    embedder = learning.fit_embedder(chunks, location)
    assert (
        embedder.weights.nbytes == 200
        and embedder.embed(["term0", "term299"]).any(axis=1).all()
    )


def test_fitted_embedder_hits_match_brute_force_search(spark, odd_tables, location):
    chunks, questions = read_tables(spark, odd_tables, "code_chunks", "eval_questions")
    embedder = learning.fit_embedder(chunks, location)

    def embed_and_normalize(df, key_col: str, text_col: str) -> tuple:
        keys, texts = zip(*collect_sorted_tuples(df, key_col, text_col))
        return keys, unit_rows(embedder.embed(list(texts)).astype(np.float32))

    row_nos, items = embed_and_normalize(chunks, "row_no", "chunk_text")
    expected = [
        (question_id, rank, row_no, -neg_score)
        for question_id, query in zip(
            *embed_and_normalize(questions, "question_id", "question")
        )
        for rank, (neg_score, row_no) in enumerate(
            sorted(zip(-(items @ query).round(6), row_nos))[:3], 1
        )
    ]
    hits = evaluation.fit_embedder(spark, odd_tables)
    assert (
        collect_sorted_tuples(hits, "question_id", "hit_rank", "row_no", "score")
        == expected
    )


@pytest.mark.parametrize("labels, chance", [([], 1 / 2), ([True, True], 3 / 4)])
def test_classifier_predicts_smoothed_prior_when_class_is_missing(
    spark, location, labels, chance
):
    schema = "features array<double>, label boolean"
    learning.fit_classifier(
        make_df(spark, schema, [([1.0], label) for label in labels]), location
    )
    predictions = make_df(spark, schema, [([5.0], None)]).select(
        learning.load_classifier(spark, location)
    )
    assert predictions.first()[0] == pytest.approx(chance)


def test_ratings_of_post_cutoff_requests_do_not_leak_into_predictions(spark, location):
    log, served_passages, ratings = read_tables(
        spark, data_dir("sf0.01"), "serving_log", "served_passages", "review_feedback"
    )
    training_ratings = ratings.join(
        log.where(col("requested_at") < CUTOFF), "request_id", "left_semi"
    )
    assert_same_rows(
        learning.predict_rejections(log, served_passages, ratings, CUTOFF, location),
        learning.predict_rejections(
            log, served_passages, training_ratings, CUTOFF, location
        ),
    )
