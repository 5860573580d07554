"""Tests for the command-line interface. All notebooks and chat messages are synthetic."""

from codelore.cli import main
from tests.building import at, body, change, make_df, payload, write_workspace
from tests.comparing import data_dir


def run(capsys, command: str, *args, **options) -> str:
    main([command, *args, *(f"--{name}={value}" for name, value in options.items())])
    return capsys.readouterr().out


def test_refresh_search_sync_and_answer_end_to_end(spark, tmp_path, table, capsys):
    entries, exports = write_workspace(
        spark, tmp_path, {"stock": payload("stock levels")}
    )
    index, changes, requests = (
        str(tmp_path / name) for name in ("index", "changes", "requests")
    )
    make_df(spark, "chunk_feed", [change(9, "insert", 5, "order lines")]).write.parquet(
        changes
    )
    make_df(
        spark, "chat_requests", [(1, None, None, at(0), body("lines"))]
    ).write.parquet(requests)

    options = {"table": table, "feed": tmp_path / "feed", "index": index}
    assert "kept" in run(capsys, "refresh", entries=entries, exports=exports, **options)
    assert "stock levels" in run(capsys, "search", "stock", index=index)
    sync_output = run(
        capsys, "sync", feed=changes, index=index, checkpoint=tmp_path / "sync"
    )
    assert "embedded" in sync_output
    answer_output = run(
        capsys, "answer", requests=requests, index=index, output=tmp_path / "answers"
    )
    assert "|order lines|" in answer_output


def test_files_are_indexed(spark, tmp_path, table, location, capsys):
    (tmp_path / "a.txt").write_text("some words")
    options = {"folder": tmp_path, "table": table, "index": location}
    assert "hash-256" in run(capsys, "index-files", pattern="*.txt", **options)
    assert "postings" in run(capsys, "prepare", index=location)
    assert "some words" in run(
        capsys, "search", "words", "--approximate", index=location
    )


def test_lists_and_runs_builtin_queries(spark, location, capsys):
    assert "cold_starts: Find the requests" in run(capsys, "list")
    run(capsys, "query", "cold_starts", data=data_dir("sf0.001"), output=location)
    assert "idle_seconds" in spark.read.parquet(location).columns
