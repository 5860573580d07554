"""Tests for stored tables, their record logs and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, isnull

from codelore.operators.materialize import passing_stages, stage
from codelore.session import new_temp_path, get_shared_folder
from codelore.sources import stored_table
from codelore.sources.records import RecordLog
from codelore.sources.stored_table import StoredTable
from tests.building import make_df, collect_sorted_tuples
from tests.measuring import work_done

SCHEMA = "key int, value string"


def test_upserts_and_deletes_match_reference_dict(
    spark, location, any_size, monkeypatch
):
    monkeypatch.setattr(stored_table, "_MAX_PATCHES", 2)
    expected = {key: "first" for key in range(40)}
    StoredTable(spark, location, ["key"]).replace(
        make_df(spark, SCHEMA, expected.items())
    )
    for step, (upsert_keys, delete_keys) in enumerate(
        [([1, 50], [2]), ([2], [1, 2]), ([], [50]), ([1], [3])]
    ):
        upserts = {key: f"step {step}" for key in upsert_keys}
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        } | upserts
        deletes_df = make_df(spark, "key int", zip(delete_keys))
        StoredTable(spark, location).upsert(
            make_df(spark, SCHEMA, upserts.items()), deletes_df
        )
        assert collect_sorted_tuples(StoredTable(spark, location).read()) == sorted(
            expected.items()
        )
    keys_df = make_df(spark, "key int", zip([1, 3, 4, 50]))
    assert collect_sorted_tuples(StoredTable(spark, location).rows_for(keys_df)) == [
        (1, "step 3"),
        (4, "first"),
    ]


def test_lookup_by_value_returns_only_current_rows(spark, location):
    table = StoredTable(spark, location, ["key"])
    table.replace(make_df(spark, SCHEMA, [(1, "old"), (2, "old")]))
    table.upsert(make_df(spark, SCHEMA, [(1, "new"), (3, "old")]))
    table.upsert(make_df(spark, SCHEMA, [(3, "new")]))
    assert collect_sorted_tuples(
        table.rows_for(make_df(spark, "value string", [("old",)]))
    ) == [(2, "old")]


def test_repeated_appends_trigger_compaction(spark, location, monkeypatch):
    monkeypatch.setattr(stored_table, "_MAX_PARTS", 2)
    table = StoredTable(spark, location, ["key"])
    for key in range(4):
        table.append(make_df(spark, SCHEMA, [(key, "x")]))
    assert len(table.folders) <= 2
    assert collect_sorted_tuples(table.read(), "key") == [(0,), (1,), (2,), (3,)]


def test_failed_write_preserves_previous_version(spark, location):
    table = StoredTable(spark, location, ["key"])
    table.replace(make_df(spark, SCHEMA, [(1, "a")]), note="first")
    failing_df = make_df(spark, SCHEMA, [(2, "b")]).where(
        isnull(assert_true(col("key") < 0))
    )
    for write in (table.replace, table.upsert, table.append):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df, note="second")
    reopened = StoredTable(spark, location)
    assert collect_sorted_tuples(reopened.read()) == [
        (1, "a")
    ] and reopened.properties == {"note": "first"}


def test_snapshot_remains_readable_after_overwrite(spark, location):
    table = StoredTable(spark, location, ["key"])
    snapshot_df = table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    table.replace(make_df(spark, "key int, other int", []))
    assert collect_sorted_tuples(snapshot_df) == [(1, "a")]
    assert table.read().columns == ["key", "other"] and table.read().isEmpty()


def test_writes_can_resume_from_earlier_version(spark, location):
    StoredTable(spark, location, ["key"]).replace(make_df(spark, SCHEMA, [(1, "a")]))
    StoredTable(spark, location).upsert(make_df(spark, SCHEMA, [(2, "given up")]))
    StoredTable(spark, location, version=1).upsert(make_df(spark, SCHEMA, [(3, "c")]))
    snapshots = [
        collect_sorted_tuples(StoredTable(spark, location, version=n).read(), "key")
        for n in (1, None)
    ]
    assert snapshots == [[(1,)], [(1,), (3,)]]


def test_range_partitioned_lookup_reads_about_one_page_per_key(
    spark, location, configure
):
    configure(
        {"skewCheckBytes": 0, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    table = StoredTable(spark, location, ["key"], ["key"], ranged=True)
    table.replace(spark.range(300_000).selectExpr("xxhash64(id) as key"))
    with work_done(spark) as task_metrics:
        assert (
            table.rows_for(spark.range(100).selectExpr("xxhash64(id) as key")).count()
            == 100
        )
    assert task_metrics["inputRecords"] < 1.1 * 100 * stored_table._PAGE_ROWS


def test_empty_upsert_does_not_create_new_version(spark, location):
    table = StoredTable(spark, location, ["key"])
    table.replace(make_df(spark, SCHEMA, [(1, "a")]))
    table.upsert(make_df(spark, SCHEMA, []))
    assert StoredTable(spark, location).version == 1


def test_missing_table_and_schema_mismatch_raise_errors(spark, location):
    table = StoredTable(spark, location, ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, SCHEMA, []))
    with pytest.raises(ValueError, match="has the columns"):
        table.upsert(make_df(spark, "key int, value int", []))


def test_record_log_returns_latest_record_and_rejects_overwrites(spark, location):
    log = RecordLog(spark, location)
    assert log.newest() == (0, None)
    for version in range(1, 12):
        log.write(version, {"n": version})
        assert log.newest() == (version, {"n": version})
    with pytest.raises(FileExistsError):
        log.write(11, {})


def test_temp_path_uses_session_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(
        spark
    )
    assert Path(new_temp_path(spark, "x")).parent == Path(shared_dir)


def test_staging_context_cleans_up_only_its_own_files(spark):
    def files_exist(*staged_dfs) -> list[bool]:
        return [
            Path(df.inputFiles()[0].removeprefix("file:")).exists() for df in staged_dfs
        ]

    existing_df = stage(spark.range(3))
    with passing_stages(spark) as retain_outer:
        with passing_stages(spark) as retain_inner:
            temp_df = stage(existing_df)
            inner_df = retain_inner(temp_df)
        assert files_exist(temp_df, inner_df) == [False, True]
        result_df = retain_outer(inner_df)
    assert files_exist(existing_df, inner_df, result_df) == [True, False, True]
    assert collect_sorted_tuples(result_df) == [(0,), (1,), (2,)]


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
