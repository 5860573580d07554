"""Tests for ingesting notebooks and files into the chunk table. Corrupt payloads are synthetic."""

import random
from base64 import b85encode

import pytest
from pyarrow import fs
from pyspark import TaskContext

from codelore.operators.notebooks import (
    decode_payloads,
    derive_source_paths,
    exclude_sources,
)
from codelore.plans import ingest
from codelore.schemas import CHUNK_SCHEMA
from codelore.sources import files as file_sources
from codelore.sources import folder_source
from codelore.sources.files import list_sources, read_documents, read_text_folder
from codelore.sources.tables import open_table, replace_table
from tests.building import make_df, payload, collect_sorted_tuples, write_workspace
from tests.measuring import work_done

WORKSPACE = {
    "orders": payload("one two\nthree"),
    "scratch": payload("excluded"),
    "Scratch": payload("kept"),
    "cut": "QUJ",
    "latin": "/w==",
    "new": None,
}


def write_files(root, contents: dict[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_strips_all_file_prefixes_from_paths_in_one_pass(spark):
    entries = make_df(
        spark, "workspace_entries", [("file:/r/a/", "a/"), ("/fifile:le:/", "file:x/")]
    )
    assert collect_sorted_tuples(
        derive_source_paths(entries), "file_name", "file_path"
    ) == [
        ("a", "/r/a/tables/a"),
        ("file:x", "/file:/tables/x"),
    ]


def test_exclude_sources_accepts_list_or_dataframe(spark):
    sources = make_df(spark, "file_name string", [("B",), ("b",), (None,)])
    for names in (["b"], make_df(spark, "file_name string", [("b",)])):
        assert collect_sorted_tuples(exclude_sources(sources, names)) == [
            (None,),
            ("B",),
        ]
    assert exclude_sources(sources, []).count() == 3


def test_decode_payloads_returns_text_or_failure_reason(spark):
    expected = {
        None: (None, "no_content"),
        "": ("", None),
        '"w6\nk="': ("é", None),
        "QR==": ("A", None),
        payload("\ufeffa\r\n"): ("\ufeffa\r\n", None),
        "QQ==QQ==": (None, "bad_base64"),
        "Q===": (None, "bad_base64"),
        "7aCA": (None, "bad_utf8"),
    }
    decoded = decode_payloads(
        make_df(spark, "n int, content string", enumerate(expected))
    )
    assert [row[1:] for row in collect_sorted_tuples(decoded)] == list(
        expected.values()
    )


def test_strict_decoding_raises_only_on_invalid_payload(spark):
    exports = make_df(spark, "n int, content string", [(1, "QQ=="), (2, "Q")])
    assert collect_sorted_tuples(
        decode_payloads(exports.where("n = 1"), strict=True)
    ) == [(1, "A", None)]
    with pytest.raises(Exception, match="bad_base64"):
        decode_payloads(exports, strict=True).count()


def test_unreadable_sources_are_quarantined(spark, tmp_path, table):
    paths = write_workspace(spark, tmp_path, WORKSPACE)
    chunks = ingest.ingest_codebase(spark, *paths, table, max_words=2)
    assert collect_sorted_tuples(chunks, "row_no", "file_name", "chunk_text") == [
        (0, "Scratch", "kept"),
        (1, "orders", "one two"),
        (2, "orders", "three"),
    ]
    assert collect_sorted_tuples(
        spark.table(ingest.quarantine_table_name(table)), "file_name", "reason"
    ) == [
        ("cut", "bad_base64"),
        ("latin", "bad_utf8"),
        ("new", "no_export"),
    ]


def test_failed_strict_ingest_preserves_existing_table(spark, tmp_path, table):
    spark.range(2).write.saveAsTable(table)
    paths = write_workspace(spark, tmp_path, WORKSPACE)
    with pytest.raises(ValueError, match="cannot read"):
        ingest.ingest_codebase(spark, *paths, table, strict=True)
    assert collect_sorted_tuples(spark.table(table)) == [(0,), (1,)]


def test_empty_ingest_overwrites_rows_and_schema(spark, tmp_path, table):
    spark.range(2).write.saveAsTable(table)
    chunks = ingest.ingest_codebase(
        spark, *write_workspace(spark, tmp_path, {"new": None}), table
    )
    assert chunks.isEmpty() and dict(chunks.dtypes) == CHUNK_SCHEMA


def test_replace_table_preserves_data_on_failure_and_allows_self_overwrite(
    spark, table
):
    stored_df = replace_table(spark.range(3), table)
    with pytest.raises(Exception, match="is not true"):
        replace_table(stored_df.where("assert_true(id < 0) is null"), table)
    assert collect_sorted_tuples(
        replace_table(spark.table(table).where("id > 0"), table)
    ) == [(1,), (2,)]


def test_replace_table_recovers_from_failure_between_drop_and_rename(
    spark, table, monkeypatch
):
    def fail_on_rename(sql: str, params: dict, original_sql=spark.sql):
        return 1 / 0 if "RENAME" in sql else original_sql(sql, params)

    replace_table(spark.range(1), table)
    with monkeypatch.context() as patched:
        patched.setattr(spark, "sql", fail_on_rename)
        with pytest.raises(ZeroDivisionError):
            replace_table(spark.range(2), table)
    assert collect_sorted_tuples(open_table(spark, table)) == [(0,), (1,)]
    assert not spark.catalog.tableExists(table)
    assert (
        replace_table(spark.range(3), table).count()
        == open_table(spark, table).count()
        == 3
    )


def test_rejects_inputs_with_invalid_schema(spark, tmp_path, table):
    entries, exports = write_workspace(spark, tmp_path, WORKSPACE)
    with pytest.raises(ValueError, match="entry_path must be string but is missing"):
        ingest.ingest_codebase(spark, exports, entries, table)


def test_folder_tree_yields_one_document_per_subfolder(spark, tmp_path, table):
    files = {
        "_first/tables/_first": b"hidden from Spark",
        "a b%20/tables/a b%20": b"",
        "c/tables/c": b"text",
        "c/tables/notes": b"decoy",
        "d/tables/other": b"no document",
        "archive/tables/archive": b"excluded",
        "plain": b"not a folder",
    }
    chunks = ingest.ingest_folder_tree(
        spark, f"file:{write_files(tmp_path, files)}/", table
    )
    assert collect_sorted_tuples(chunks, "file_no", "file_path", "chunk_text") == [
        (0, "/_first/tables/_first", "hidden from Spark"),
        (2, "/c/tables/c", "text"),
    ]


def test_text_files_round_trip_unchanged(spark, tmp_path, table):
    text = "\ufeffone\r\n\r\ntwo – three\n"
    files = {"a.txt": text.encode(), "b.txt": b" ", "c.txt": b"\xff"}
    files |= {"a.bak": b"another name", "d/e.txt": b"another folder"}
    report = ingest.ingest_text_folder(
        spark, write_files(tmp_path, files), table, max_words=3
    )
    assert collect_sorted_tuples(report) == [
        ("a.txt", 0, text, 2),
        ("b.txt", 1, " ", 0),
    ]
    assert collect_sorted_tuples(spark.table(ingest.quarantine_table_name(table))) == [
        ("c.txt", "/c.txt", "bad_utf8")
    ]


def test_reports_missing_file_listed_in_manifest(spark, tmp_path):
    manifest = make_df(spark, "file_name string, file_path string", [("gone", "/gone")])
    assert collect_sorted_tuples(read_documents(manifest, str(tmp_path))) == [
        ("gone", "/gone", None, "missing")
    ]


@pytest.mark.parametrize("most_shares", [2, 64])
def test_executors_list_and_read_empty_and_hidden_files(
    spark, tmp_path, monkeypatch, most_shares
):
    monkeypatch.setattr(file_sources, "_MAX_SHARES", most_shares)
    monkeypatch.setattr(folder_source, "_NAMES_PER_PAGE", 2)
    texts = {".a.txt": "", "_b.txt": "b", **{f"{n}.txt": "x" * n for n in range(20)}}
    files = {name: text.encode() for name, text in texts.items()}
    folder = write_files(tmp_path, files | {"f.bak": b"", "g.txt/h.txt": b""})
    assert (
        dict(
            collect_sorted_tuples(
                read_text_folder(spark, folder), "file_name", "file_text"
            )
        )
        == texts
    )


def test_remote_storage_is_opened_only_on_executors(spark, tmp_path, monkeypatch):
    folder = write_files(tmp_path, {f"in/{n}/tables/{n}": b"text" for n in range(40)})

    def open_on_executor(uri: str) -> tuple:
        if TaskContext.get() is None:
            raise PermissionError("the driver has no access")
        return fs.SubTreeFileSystem(folder, fs.LocalFileSystem()), uri.removeprefix(
            "far://"
        )

    monkeypatch.setattr(folder_source, "open_storage", open_on_executor)
    sources = (
        list_sources(spark, "far://in")
        .selectExpr("*", "spark_partition_id() task")
        .collect()
    )
    assert sorted(int(source.file_name) for source in sources) == list(range(40))
    assert {source.bytes for source in sources} == {4} and len(
        {s.task for s in sources}
    ) == 4


def test_large_ingest_shuffles_text_once(spark, tmp_path, table, as_if_large):
    rng = random.Random(0)
    contents = {
        f"n{n}": payload(b85encode(rng.randbytes(20_000)).decode()) for n in range(100)
    }
    paths = write_workspace(spark, tmp_path, contents)
    with work_done(spark) as metrics:
        chunks = ingest.ingest_codebase(spark, *paths, table)
    assert collect_sorted_tuples(chunks, "row_no", "file_name") == list(
        enumerate(sorted(contents))
    )
    assert metrics["shuffleWriteBytes"] < 1.1 * sum(map(len, contents.values()))


def test_files_are_read_in_size_limited_batches(tmp_path):
    contents = {f"{n}.txt": bytes([n]) * (1 << 20) for n in range(9)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    reader = folder_source.FolderSource(
        {"path": str(tmp_path), "content": "true"}
    ).reader(None)
    batches = list(reader.read(*reader.partitions()))
    assert max(batch.nbytes for batch in batches) < 4 << 20
    assert {
        r["file_name"]: r["content"] for b in batches for r in b.to_pylist()
    } == contents
