"""Tests comparing approximate posting-list search with exact search. All texts are synthetic."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from codelore.models import HashEmbedder
from codelore.operators.index import embed_text
from codelore.operators.matrices import unit_rows
from codelore.operators.neighbours import nearest
from codelore.operators.postings import (
    EFFORT,
    choose_tiers,
    build_postings,
    search_postings,
)
from codelore.operators.retrieval import retrieve, similarity_search
from codelore.plans.indexing import create_index, open_index, sync_index
from codelore.plans.posting_store import PostingStore
from codelore.plans.tuning import tune_search_effort
from codelore.session import get_shared_folder
from codelore.sources.stored_table import StoredTable
from codelore.sources.tables import read_tables
from tests.building import (
    CountingEmbedder,
    change,
    make_chunk,
    make_df,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, data_dir
from tests.measuring import work_done

EMBEDDER = HashEmbedder()


def embedded(spark, key: str, texts):
    return embed_text(
        make_df(spark, f"{key} long, text string", enumerate(texts)), "text", EMBEDDER
    )


def make_random_texts(count: int, word_limit: int) -> list[str]:
    rng = random.Random(count)
    sizes = (rng.randrange(word_limit) for _ in range(count))
    return [" ".join(f"w{rng.randrange(60)}" for _ in range(size)) for size in sizes]


@pytest.fixture(scope="module")
def usual(spark, tmp_path_factory):
    """Return the embedded search calls and the chunk index for the sf0.1 dataset."""
    calls, chunks = read_tables(spark, data_dir("sf0.1"), "search_calls", "code_chunks")
    index = create_index(
        chunks, str(tmp_path_factory.mktemp("index")), EMBEDDER, approximate=True
    )
    return embed_text(calls, "query_text", EMBEDDER), index


def test_searching_all_tiers_matches_exact_search(spark, location, any_size, configure):
    configure({"tileBytes": 250_000})
    items = embedded(spark, "row_no", make_random_texts(150, 30) * 2)
    queries = embedded(spark, "id", filter(None, make_random_texts(20, 5)))
    index = PostingStore(spark, location).build(items)
    hits = search_postings(queries, index, "id", effort=1e9)
    assert_same_rows(hits, nearest(queries, items, "id"))


def test_each_query_scores_small_fraction_of_vectors(usual):
    calls, index = usual
    sizes = dict(collect_sorted_tuples(index.postings.sizes, "tier", "vectors"))
    routed_calls = (
        choose_tiers(calls, index.postings.sizes, 3, EFFORT).select("tiers").collect()
    )
    fractions = (
        np.array([sum(map(sizes.get, call.tiers)) for call in routed_calls])
        / index.rows.count()
    )
    assert fractions.mean() < 0.15 and fractions.max() < 0.3


def test_single_and_batch_search_return_same_hits(usual, configure):
    calls, index = usual
    is_first_call = col("call_id") == calls.first().call_id
    single_hits = collect_sorted_tuples(
        search_postings(calls.where(is_first_call), index.postings, "call_id")
    )
    configure({"broadcastBytes": 0})
    assert (
        collect_sorted_tuples(
            search_postings(calls, index.postings, "call_id").where(is_first_call)
        )
        == single_hits
        != []
    )


def test_single_search_reads_few_postings_and_writes_nothing(spark, usual, configure):
    configure({"skewCheckBytes": 0})
    _, index = usual
    with work_done(spark) as metrics:
        hits = similarity_search(
            index, "Who reads depot_registry ?", approximate=True
        ).collect()
    assert len(hits) == 3 and metrics["outputRecords"] == 0
    posting_index = index.postings
    assert (
        metrics["inputRecords"] - posting_index.sizes.count()
        < posting_index.postings.count() / 10
    )


def test_duplicate_vectors_do_not_displace_best_match(spark, location):
    texts = ["red"] * 900 + ["red green blue", *make_random_texts(300, 30)]
    index = PostingStore(spark, location).build(embedded(spark, "row_no", texts))
    hits = search_postings(embedded(spark, "id", ["red green blue"]), index, "id")
    assert collect_sorted_tuples(hits, "hit_rank", "row_no") == [
        (1, 900),
        (2, 0),
        (3, 1),
    ]


@pytest.mark.parametrize("texts", [[], ["", "a"], ["", " ", "", "b", "b"]])
def test_blank_and_unknown_queries_return_available_hits_up_to_k(
    spark, location, texts
):
    index = PostingStore(spark, location).build(embedded(spark, "row_no", texts))
    hits = search_postings(embedded(spark, "id", ["", "unknown"]), index, "id")
    assert len(set(collect_sorted_tuples(hits, "id", "row_no"))) == 2 * min(
        len(texts), 3
    )


def test_sync_matches_rebuild_after_interrupted_sync(spark, location, monkeypatch):
    def fail_on_index_upsert(table, *args, upsert=StoredTable.upsert, **kwargs):
        return 1 / 0 if table.location == location else upsert(table, *args, **kwargs)

    chunks = make_df(
        spark,
        "code_chunks",
        [make_chunk(*row) for row in enumerate(make_random_texts(40, 20))],
    )
    postings_before = create_index(
        chunks, location, EMBEDDER, approximate=True
    ).postings.postings
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    staging_dirs = set(shared_dir.glob("stage-*"))
    failed_changes = [change(1, "insert", 77, "never arrives"), change(1, "delete", 9)]
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(StoredTable, "upsert", fail_on_index_upsert)
        sync_index(make_df(spark, "chunk_feed", failed_changes), location, EMBEDDER)
    assert_same_rows(
        open_index(spark, location, EMBEDDER).postings.postings, postings_before
    )

    feed = [
        change(1, "delete", 0),
        change(1, "delete", 99),
        change(1, "update", 1, "w1 w2 w1"),
    ]
    feed += [
        change(1, "insert", 50, ""),
        change(1, "update", 2, "w1 w2 w1", name="moved"),
    ]
    embedder = CountingEmbedder(spark)
    index = sync_index(make_df(spark, "chunk_feed", feed), location, embedder)
    rebuilt = build_postings(index.rows, "row_no")
    assert_same_rows(index.postings.postings, rebuilt)
    sizes = collect_sorted_tuples(index.postings.sizes, "tier", "postings")
    assert sizes == collect_sorted_tuples(rebuilt.groupBy("tier").count())
    assert embedder.texts.value == 1
    assert staging_dirs and set(shared_dir.glob("stage-*")) == staging_dirs


def test_tuning_saves_lowest_effort_meeting_target_recall(spark, location):
    texts = make_random_texts(400, 40)
    query_texts = sorted(set(make_random_texts(60, 6)))
    chunks = make_df(
        spark, "code_chunks", [make_chunk(*row) for row in enumerate(texts)]
    )
    questions = make_df(spark, "n int, question string", enumerate(query_texts))
    create_index(chunks, location, EMBEDDER, approximate=True)
    untuned = tune_search_effort(questions.limit(0), location, EMBEDDER)
    assert collect_sorted_tuples(untuned) == [(EFFORT, None, None, True)]

    *lower_efforts, chosen = (
        tune_search_effort(questions, location, EMBEDDER).orderBy("effort").collect()
    )
    hits = retrieve(questions, open_index(spark, location, EMBEDDER), approximate=True)
    embeddings = (unit_rows(EMBEDDER.embed(batch)) for batch in (query_texts, texts))
    third_best = np.sort(np.inner(*embeddings))[:, -3]
    recall = np.mean(
        [
            score >= third_best[n] - 1e-6
            for n, score in collect_sorted_tuples(hits, "n", "score")
        ]
    )
    assert (
        lower_efforts[-1].recall < 0.9 <= chosen.recall == pytest.approx(recall)
        and chosen.chosen
    )


def test_approximate_search_rejects_unprepared_index(spark, location):
    index = create_index(
        make_df(spark, "code_chunks", [make_chunk(0, "a")]), location, EMBEDDER
    )
    with pytest.raises(ValueError, match="prepared for it"):
        similarity_search(index, "a", approximate=True)
