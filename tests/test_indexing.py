"""Tests for creating, opening, syncing and refreshing the stored index."""

import hashlib

import numpy as np
import pytest

from codelore.models import HashEmbedder
from codelore.operators.changes import (
    apply_changes,
    find_changed_ranges,
    compute_chunk_changes,
)
from codelore.operators.index import build_index, embed_text
from codelore.operators.retrieval import similarity_search
from codelore.plans.indexing import (
    SYNC_COLUMNS,
    create_index,
    index_cells,
    open_index,
    sync_index,
)
from codelore.plans.refresh import (
    open_feed,
    record_commit,
    refresh_codebase_index,
    restore_chunk_table,
    sync_from_table,
)
from codelore.sources.stored_table import StoredTable
from codelore.sources.tables import write_chunk_table
from tests.building import (
    CountingEmbedder,
    at,
    change,
    make_chunk,
    make_df,
    payload,
    collect_sorted_tuples,
    write_workspace,
)
from tests.comparing import assert_same_rows
from tests.measuring import work_done

EMBEDDER = HashEmbedder()


@pytest.fixture
def chunks(spark):
    return make_df(
        spark,
        "code_chunks",
        [make_chunk(0, "alpha"), make_chunk(1, "beta"), make_chunk(2, "gamma")],
    )


def test_hash_embedder_matches_reference_implementation():
    texts = ["", " a\x1fA a\u3000é ", "x\u200by ?\n"]
    expected = np.zeros((3, 7))
    for row, text in enumerate(texts):
        for word in text.split():
            word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
            expected[row, word_hash % 7] += -1 if word_hash // 7 % 2 else 1
    assert np.array_equal(HashEmbedder(7).embed(texts), expected)


@pytest.mark.parametrize("keys", [[1, 1], [None, 2]])
def test_rejects_null_or_duplicate_keys(spark, keys):
    with pytest.raises(ValueError, match="unique and not null"):
        build_index(
            make_df(spark, "code_chunks", [make_chunk(key, "a") for key in keys]),
            EMBEDDER,
        )


def test_rejects_non_finite_embeddings(chunks):
    class NanEmbedder:
        embedder_id, width = "faulty", 2

        def embed(self, texts):
            return np.full((len(texts), 2), np.nan)

    with pytest.raises(Exception, match="2 finite numbers"):
        embed_text(chunks, "chunk_text", NanEmbedder()).collect()


def test_indexes_and_searches_table_with_custom_schema(spark, location):
    notes = make_df(
        spark, "id string, note string, page int", [("a", "red", 1), ("b", None, 2)]
    )
    index = create_index(
        notes, location, HashEmbedder(8), key="id", text="note", columns=["page"]
    )
    assert index.name == "store" and "note" not in index.rows.columns
    hits = similarity_search(index, "red", columns=["page"])
    assert collect_sorted_tuples(hits) == [(1, "a", 1.0, 1), (2, "b", 0.0, 2)]


def test_incomplete_index_cannot_be_opened(spark, chunks, location):
    with pytest.raises(Exception, match="embedder is down"):
        create_index(chunks, location, CountingEmbedder(spark, poison="beta"))
    with pytest.raises(FileNotFoundError):
        open_index(spark, location, EMBEDDER)


def test_rejects_mismatched_embedder(spark, chunks, location):
    create_index(chunks, location, EMBEDDER)
    with pytest.raises(ValueError, match="needs the embedder hash-256"):
        open_index(spark, location, HashEmbedder(64))
    with pytest.raises(ValueError, match="needs the embedder hash-256"):
        sync_index(make_df(spark, "chunk_feed", []), location, HashEmbedder(64))


def test_sync_matches_rebuild_and_embeds_only_new_text(
    spark, chunks, location, any_size
):
    changes = [
        change(2, "delete", 0),
        change(1, "update", 0, "overtaken"),
        change(1, "update", 1, "alpha"),
        *(change(3, "insert", key, "delta") for key in (7, 8, 9, 9)),
        change(3, "delete", 55),
    ]
    feed = make_df(spark, "chunk_feed", changes)
    embedder = CountingEmbedder(spark)
    create_index(chunks, location, EMBEDDER)
    synced = sync_index(feed, location, embedder).rows
    assert_same_rows(
        synced.drop("vector_source"), build_index(apply_changes(chunks, feed), EMBEDDER)
    )
    sources = dict(collect_sorted_tuples(synced, "row_no", "vector_source"))
    assert sources == {
        1: "reused",
        2: "kept",
        7: "embedded",
        8: "embedded",
        9: "embedded",
    }

    version = StoredTable(spark, location).version
    sync_index(feed, location, embedder)
    assert StoredTable(spark, location).version == version and embedder.texts.value == 1


def test_cells_are_reused_until_index_changes(spark, chunks, location):
    create_index(chunks, location, EMBEDDER)
    first, second = (index_cells(spark, location, EMBEDDER).vectors for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
    sync_index(
        make_df(spark, "chunk_feed", [change(1, "delete", 0)]), location, EMBEDDER
    )
    assert collect_sorted_tuples(
        index_cells(spark, location, EMBEDDER).vectors, "row_no"
    ) == [(1,), (2,)]


def test_sync_assigns_only_changed_vectors_to_cells(spark, chunks, location):
    create_index(chunks, location, EMBEDDER)
    files_before = index_cells(spark, location, EMBEDDER).vectors.inputFiles()
    feed = make_df(spark, "chunk_feed", [change(1, "update", 0, "beta beta")])
    sync_index(feed, location, EMBEDDER)
    cells = index_cells(spark, location, EMBEDDER)
    new_files = set(cells.vectors.inputFiles()) - set(files_before)
    assert collect_sorted_tuples(
        spark.read.parquet(*new_files).dropna(subset="embedding"), "row_no"
    ) == [(0,)]
    cell_by_row = dict(collect_sorted_tuples(cells.vectors, "row_no", "cell"))
    assert (
        cell_by_row[0] == cell_by_row[1] != cell_by_row[2]
        and cells.centres.table.rows == 2
    )


def test_small_sync_avoids_full_index_scan(spark, location):
    notes = spark.range(40_000).selectExpr("id", "string(id) as note")
    embedder = HashEmbedder(4)
    create_index(notes, location, embedder, key="id", text="note")
    schema = "id long, note string, change_type string, commit_version long"
    with work_done(spark) as metrics:
        index = sync_index(
            make_df(spark, schema, [(5, "31000", "update", 1)]), location, embedder
        )
    assert collect_sorted_tuples(index.rows.where("id = 5"), "vector_source") == [
        ("reused",)
    ]
    assert metrics["inputRecords"] < 0.05 * 40_000


def test_embedding_is_reused_while_any_key_references_its_text(spark, chunks, location):
    create_index(chunks, location, EMBEDDER)
    commits = [
        [
            change(1, "insert", 7, "alpha"),
            change(1, "delete", 0),
            change(1, "update", 1, "new"),
        ],
        [
            change(2, "insert", key, text)
            for key, text in enumerate(["alpha", "beta", "new"], 8)
        ],
    ]
    for commit in commits:
        index = sync_index(make_df(spark, "chunk_feed", commit), location, EMBEDDER)
    sources = collect_sorted_tuples(
        index.rows.where("commit_version = 2"), "chunk_text", "vector_source"
    )
    assert sources == [("alpha", "reused"), ("beta", "embedded"), ("new", "reused")]
    text_references = StoredTable(spark, f"{location}/holders").read()
    assert collect_sorted_tuples(text_references, "row_no") == collect_sorted_tuples(
        index.rows, "row_no"
    )


def test_syncs_index_from_named_chunk_table(spark, chunks, table, tmp_path):
    embedder = CountingEmbedder(spark)
    locations = (str(tmp_path / "feed"), str(tmp_path / "index"))
    for snapshot in (
        chunks,
        make_df(spark, "code_chunks", [make_chunk(0, "gamma"), make_chunk(1, "new")]),
    ):
        write_chunk_table(snapshot, table)
        index = sync_from_table(spark, table, *locations, embedder)
    assert (
        collect_sorted_tuples(index.rows, "chunk_text") == [("gamma",), ("new",)]
        and embedder.texts.value == 4
    )


def test_interrupted_sync_resumes_with_remaining_texts(
    spark, chunks, location, configure
):
    configure({"modelRowsPerSave": 10})
    create_index(chunks, location, EMBEDDER, resumable=True)
    feed = make_df(
        spark, "chunk_feed", [change(1, "insert", n, f"text {n}") for n in range(30)]
    )
    with pytest.raises(Exception, match="embedder is down"):
        sync_index(feed, location, CountingEmbedder(spark, poison="text 7"))
    embedder = CountingEmbedder(spark)
    assert (
        sync_index(feed, location, embedder).rows.count()
        == 30
        > embedder.texts.value
        > 0
    )


def test_restored_table_can_be_indexed_and_synced(spark, chunks, location, table):
    feed = make_df(
        spark, "chunk_feed", [change(1, "delete", 0), change(9, "delete", 1)]
    )
    create_index(restore_chunk_table(chunks, feed, at(5), table), location, EMBEDDER)
    assert collect_sorted_tuples(
        sync_index(feed, location, EMBEDDER).rows, "row_no"
    ) == [(2,)]


def test_failed_sync_leaves_index_readable(spark, chunks, location):
    rows_before = create_index(chunks, location, EMBEDDER).rows
    feed = make_df(
        spark, "chunk_feed", [change(1, "delete", 0), change(1, "update", 1, "new")]
    )
    with pytest.raises(Exception, match="embedder is down"):
        sync_index(feed, location, CountingEmbedder(spark, poison="new"))
    assert_same_rows(open_index(spark, location, EMBEDDER).rows, rows_before)


def test_interrupted_build_resumes_with_remaining_texts(spark, location, configure):
    configure({"modelRowsPerSave": 10})
    chunks = make_df(
        spark, "code_chunks", [make_chunk(n, f"text {n % 30}") for n in range(60)]
    )
    with pytest.raises(Exception, match="embedder is down"):
        create_index(
            chunks, location, CountingEmbedder(spark, poison="text 7"), resumable=True
        )
    embedder = CountingEmbedder(spark)
    index = create_index(chunks, location, embedder, resumable=True)
    assert 0 < embedder.texts.value < 30
    assert_same_rows(index.rows.drop(*SYNC_COLUMNS), build_index(chunks, EMBEDDER))


def test_embedder_id_allows_special_characters(spark, chunks, location):
    embedder = CountingEmbedder(spark)
    embedder.embedder_id = "team/model:v2 [large]"
    for _ in range(2):
        assert (
            create_index(chunks, location, embedder, resumable=True).rows.count() == 3
        )
    assert embedder.texts.value == 3


def test_applying_computed_changes_reproduces_new_snapshot(spark, chunks):
    new_df = make_df(
        spark,
        "code_chunks",
        [make_chunk(1, "beta"), make_chunk(2, "gamma", "moved"), make_chunk(3, "")],
    )
    changes = compute_chunk_changes(chunks, new_df, 4)
    assert collect_sorted_tuples(changes, "row_no", "change_type") == [
        (0, "delete"),
        (2, "update"),
        (3, "insert"),
    ]
    assert_same_rows(apply_changes(chunks, changes).drop("commit_version"), new_df)


def test_shuffles_text_only_for_changed_ranges(spark, as_if_large):
    def make_snapshot(text_expr: str):
        return spark.range(50_000).selectExpr(
            "id as row_no", f"sha2(string({text_expr}), 512) as text"
        )

    old_df = make_snapshot("id")
    new_df = make_snapshot("if(id % 30000 = 7, -1, id)")
    with work_done(spark) as metrics:
        changes = collect_sorted_tuples(
            compute_chunk_changes(old_df, new_df, 1), "row_no"
        )
    assert (
        changes == [(7,), (30_007,)]
        and metrics["shuffleWriteBytes"] < 0.03 * 2 * 50_000 * 128
    )


def test_detects_changes_when_range_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr("codelore.operators.changes._MOST_RANGES", 3)
    old_df, new_df = (
        spark.range(start, 9000, 500).toDF("row_no") for start in (-3000, 0)
    )
    assert collect_sorted_tuples(compute_chunk_changes(old_df, new_df, 1)) == [
        (n, "delete", 1) for n in range(-3000, 0, 500)
    ]


def test_digests_detect_moved_nulls_and_swapped_values(spark):
    schema = "name string, one string, other string, tags array<string>"
    old = [
        ("a", "x", None, []),
        ("b", "", "", ["x", None]),
        ("c", "x", "", []),
        ("d", "y", "", []),
    ]
    new = [
        ("a", None, "x", []),
        ("b", "", "", [None, "x"]),
        ("c", "y", "", []),
        ("d", "x", "", []),
    ]
    snapshots = [
        make_df(spark, schema, [*rows, ("same", None, None, None)])
        for rows in (old, new)
    ]
    assert find_changed_ranges(*snapshots, "name").count() == 4
    assert collect_sorted_tuples(
        compute_chunk_changes(*snapshots, 1, "name"), "name"
    ) == list(zip("abcd"))


def test_record_commit_is_idempotent_per_version(spark, chunks, location):
    for version in (2, 1, 2, 1):
        record_commit(open_feed(spark, location), chunks.limit(0), chunks, version)
    assert collect_sorted_tuples(
        open_feed(spark, location).read().groupBy("commit_version").count()
    ) == [
        (1, 3),
        (2, 3),
    ]


def test_refresh_reuses_embeddings_of_renumbered_chunks(spark, tmp_path, table):
    embedder = CountingEmbedder(spark)
    notebooks = {"b": payload("one"), "c": payload("two")}
    old_paths = write_workspace(spark, tmp_path / "first", notebooks)
    new_paths = write_workspace(
        spark, tmp_path / "second", {"a": payload("new"), **notebooks}
    )
    targets = table, str(tmp_path / "feed"), str(tmp_path / "index")

    refresh_codebase_index(spark, *old_paths, *targets, embedder)
    with pytest.raises(Exception, match="embedder is down"):
        refresh_codebase_index(
            spark, *new_paths, *targets, CountingEmbedder(spark, poison="new")
        )
    index = refresh_codebase_index(spark, *new_paths, *targets, embedder)

    assert collect_sorted_tuples(
        index.rows, "row_no", "chunk_text", "vector_source"
    ) == [
        (0, "new", "embedded"),
        (1, "one", "reused"),
        (2, "two", "reused"),
    ]
    assert embedder.texts.value == 3
    assert (
        collect_sorted_tuples(open_feed(spark, targets[1]).read(), "commit_version")
        == [(1,)] * 3
    )
