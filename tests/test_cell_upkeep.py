"""Tests for splitting and merging index cells during syncs."""

import math

import numpy as np
import pytest

from codelore.operators.approximate import retrieve_approx
from codelore.operators.cell_upkeep import CellLimits
from codelore.operators.matrices import unit_rows
from codelore.operators.retrieval import retrieve
from codelore.plans import cell_store
from codelore.plans.cell_store import CellStore
from codelore.plans.indexing import create_index
from codelore.streaming.knowledge import sync_index_stream
from codelore.streaming.runner import read_stream
from tests.building import (
    TopicEmbedder,
    change,
    make_chunk,
    make_df,
    collect_sorted_tuples,
)
from tests.measuring import work_done

SHAPE = CellLimits(first_cells=1, most_cells=2, most_vectors=2)


def vectors(spark, vectors_by_key: dict):
    rows = [(key, vector, len(vector)) for key, vector in vectors_by_key.items()]
    return make_df(spark, "row_no long, embedding array<float>, space long", rows)


def make_clustered_vectors(keys: range) -> dict:
    return dict(zip(keys, TopicEmbedder().embed([f"{key % 12} {key}" for key in keys])))


def assert_cell_invariants(index, keys, limits: CellLimits = SHAPE) -> dict:
    """Check cell limits, metadata and co-location of identical vectors; return each key's cell."""
    rows = index.vectors.collect()
    cells = index.centres.table.df.collect()
    sqrt_n = math.ceil(math.sqrt(len(rows)))
    assert sorted(row.row_no for row in rows) == sorted(keys)
    assert len(cells) == len({row.cell for row in rows}) <= limits.most_cells * sqrt_n
    assert sum(cell.vectors for cell in cells) == len(
        {tuple(row.embedding) for row in rows}
    )
    for cell in cells:
        members = np.array([row.embedding for row in rows if row.cell == cell.cell])
        assert cell.members == len(members)
        assert (
            cell.vectors
            == len(np.unique(members, axis=0))
            <= limits.most_vectors * sqrt_n
        )
        assert (
            unit_rows(members) @ unit_rows(np.array([cell.centre]))[0]
        ).min() >= np.cos(cell.radius)
    return {row.row_no: row.cell for row in rows}


def test_recall_is_stable_as_streamed_index_grows_fourfold(
    spark, tmp_path, monkeypatch
):
    def make_text(key: int) -> str:
        # Later keys introduce topics that the initial cells were not trained on.
        return f"topic{key % 5 + key // 300 * 3} {key}"

    embedder, (location, feed_dir, checkpoint_dir) = TopicEmbedder(), (
        str(tmp_path / n) for n in "abc"
    )
    chunks = make_df(
        spark, "code_chunks", [make_chunk(key, make_text(key)) for key in range(300)]
    )
    cells = create_index(chunks, location, embedder, approximate=True).cells
    prev_cell_by_key = dict(collect_sorted_tuples(cells.vectors, "row_no", "cell"))
    monkeypatch.setattr(cell_store, "train_centres", None)
    for n_rows in (600, 1200):
        inserts = [
            change(1, "insert", key, make_text(key))
            for key in range(len(prev_cell_by_key), n_rows)
        ]
        make_df(spark, "chunk_feed", inserts).coalesce(1).write.mode("append").parquet(
            feed_dir
        )
        stream = read_stream(spark, feed_dir, "chunk_feed")
        index = sync_index_stream(stream, location, embedder, checkpoint_dir)
        cell_by_key = assert_cell_invariants(index.cells, range(n_rows), CellLimits())
        assert (
            np.mean(
                [cell_by_key[key] != cell for key, cell in prev_cell_by_key.items()]
            )
            < 0.2
        )
        prev_cell_by_key = cell_by_key

        queries = [f"{make_text(key)}?" for key in range(0, n_rows, 7)]
        questions = make_df(spark, "n int, question string", enumerate(queries))
        hits = collect_sorted_tuples(
            retrieve(questions, index, approximate=True), "n", "score"
        )
        embeddings = (
            unit_rows(embedder.embed(texts))
            for texts in (queries, [*map(make_text, range(n_rows))])
        )
        third_best = np.sort(np.inner(*embeddings))[:, -3]
        assert np.sum(
            [score >= third_best[n] - 1e-5 for n, score in hits]
        ) >= 0.9 * 3 * len(queries)


def test_skewed_cell_is_split_even_when_too_large_for_one_task(
    spark, location, configure
):
    store = CellStore(spark, location)
    initial = make_clustered_vectors(range(100))
    store.build(vectors(spark, initial), shape=SHAPE)
    noise = np.random.default_rng(0).normal(size=(500, 32))
    skewed_inserts = {100 + n: initial[0] + 0.05 * noise[n] for n in range(500)}
    skewed_inserts |= {600 + n: initial[1] * 2.0 ** (n - 40) for n in range(80)}
    skewed_inserts |= {700 + n: initial[2] for n in range(300)}
    configure({"tileBytes": 200 * 8 * 32})
    assert_cell_invariants(
        store.sync(vectors(spark, skewed_inserts)), initial | skewed_inserts
    )


def test_bulk_delete_merges_cells_and_new_vector_space_gets_separate_cells(
    spark, location
):
    store = CellStore(spark, location)
    store.build(vectors(spark, make_clustered_vectors(range(900))), shape=SHAPE)
    deleted_keys = spark.range(30, 2000).toDF("row_no")
    upserts = vectors(spark, {0: np.zeros(32), 31: np.ones(32)})
    assert_cell_invariants(store.sync(upserts, deleted_keys), [*range(30), 31])
    index = store.sync(vectors(spark, {0: [1.0, 0.0], 1: [0.0, 1.0]}))
    query = vectors(spark, {7: [1.0, 0.1]}).withColumnRenamed("row_no", "id")
    assert collect_sorted_tuples(
        retrieve_approx(query, index, "id"), "hit_rank", "row_no"
    ) == [(1, 0), (2, 1)]


def test_small_sync_is_incremental_and_failed_sync_leaves_index_unchanged(
    spark, location, configure, monkeypatch
):
    configure({"skewCheckBytes": 0})
    initial = make_clustered_vectors(range(30_000))
    before = CellStore(spark, location).build(
        vectors(spark, initial), shape=CellLimits(1, 2, 8)
    )
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(cell_store, "describe_cells", None)
        CellStore(spark, location).sync(
            vectors(spark, {-1: initial[3]}), vectors(spark, {8: []})
        )
    assert (
        CellStore(spark, location).open().vectors.inputFiles()
        == before.vectors.inputFiles()
    )

    with work_done(spark) as metrics:
        index = CellStore(spark, location).sync(vectors(spark, {5: initial[29_000]}))
    assert metrics["inputRecords"] < 30_000 / 4
    assert metrics["outputRecords"] - index.centres.table.rows < 10
    cell_by_key = dict(collect_sorted_tuples(index.vectors, "row_no", "cell"))
    assert (
        cell_by_key.keys() == initial.keys() and cell_by_key[5] == cell_by_key[29_000]
    )


def test_rejects_incompatible_cell_limits():
    with pytest.raises(ValueError, match="too little room"):
        CellLimits(most_cells=1, most_vectors=1)
