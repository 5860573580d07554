"""Tests for incremental correction and folder indexing. Chat messages and ratings are synthetic."""

from codelore.models import ExtractiveModel
from codelore.plans.corrections import answer_with_corrections
from codelore.plans.indexing import create_index, open_index
from codelore.plans.refresh import open_feed, refresh_folder_index
from codelore.sources.stored_table import StoredTable
from tests.building import (
    CountingEmbedder,
    at,
    body,
    make_chunk,
    make_df,
    collect_sorted_tuples,
)
from tests.test_ingest import write_files


def test_index_retains_only_active_corrections(spark, tmp_path, table, location):
    chunks = make_df(spark, "code_chunks", [make_chunk(4, "stock")])
    embedder = CountingEmbedder(spark)
    questions = ["where is stock", "where is stock", "who owns rates", "all fine"]
    requests = make_df(
        spark, "request_id long, body string", enumerate(map(body, questions))
    )
    ratings = [
        (0, 1, 1, at(0), False, "in the depot"),
        (1, 2, 1, at(0), False, "the bank"),
    ]
    ratings += [(2, 3, 1, at(0), True, None)]

    def run_pipeline() -> tuple[list, list]:
        feedback = make_df(spark, "review_feedback", ratings)
        models = (embedder, ExtractiveModel())
        answers = answer_with_corrections(
            requests,
            feedback,
            chunks,
            location,
            *models,
            table,
            str(tmp_path / "answers")
        )
        index = open_index(spark, location, embedder)
        indexed_rows = collect_sorted_tuples(
            index.rows, "row_no", "file_path", "chunk_text"
        )
        return (
            collect_sorted_tuples(answers, "request_id", "own_correction"),
            indexed_rows[1:],
        )

    create_index(chunks, location, embedder)
    first_result = run_pipeline()
    assert first_result == (
        [(1, True), (2, True)],
        [
            (5, "/corrections/0", "where is stock in the depot"),
            (6, "/corrections/2", "who owns rates the bank"),
        ],
    )
    version = StoredTable(spark, location).version
    assert (
        run_pipeline() == first_result
        and StoredTable(spark, location).version == version
    )

    ratings += [(3, 1, 1, at(1), False, None), (4, 2, 1, at(1), False, "the board")]
    assert run_pipeline() == (
        [(1, False), (2, True)],
        [(5, "/corrections/2", "who owns rates the board")],
    )
    assert (
        embedder.texts.value == 4 + 3 * 2
    ), "four chunks, and two questions in each run"


def test_unchanged_folder_adds_no_change_feed_records(spark, tmp_path, table, location):
    root = write_files(tmp_path / "in", {"b/tables/b": b"text"})
    feed_path = str(tmp_path / "feed")
    embedder = CountingEmbedder(spark)
    refresh_folder_index(spark, root, table, feed_path, location, embedder)
    write_files(tmp_path / "in", {"a/tables/a": b"earlier"})
    for _ in range(2):
        index = refresh_folder_index(spark, root, table, feed_path, location, embedder)
        vector_sources = dict(
            collect_sorted_tuples(index.rows, "file_name", "vector_source")
        )
        assert vector_sources == {"a": "embedded", "b": "reused"}
        assert collect_sorted_tuples(
            open_feed(spark, feed_path).read(), "commit_version"
        ) == [(1,), (1,)]
    assert embedder.texts.value == 2
