"""Tests for stream restarts, replays and late data. All chat turns and ratings are synthetic."""

import random
from datetime import timedelta
from itertools import count
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest

from codelore.models import HashEmbedder
from codelore.operators.monitoring import monitor_requests
from codelore.operators.outages import AlarmRule, find_incidents, count_requests_by_slot
from codelore.operators.usage import sessionize_activity, aggregate_slot_activity
from codelore.plans.indexing import create_index, sync_index
from codelore.queries import streams
from codelore.sources import stored_table
from codelore.sources.stored_table import StoredTable
from codelore.streaming import answers, knowledge, operations
from codelore.streaming.runner import read_stream, replay, run_batches
from tests.building import (
    CountingEmbedder,
    CountingModel,
    make_arrow_table,
    at,
    body,
    change,
    make_chunk,
    make_df,
    payload,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, data_dir
from tests.measuring import work_done


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends a Parquet file to a standard table and returns its stream."""

    def append_file(name: str, *rows):
        source_dir = tmp_path / name
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return read_stream(spark, str(source_dir), name)

    return append_file


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "progress")


@pytest.fixture
def replayed(places):
    """Return the same table path with a new checkpoint path, forcing a full replay."""
    return places[0], f"{places[1]}-lost"


def make_log_row(
    request_id: int, minute: float, delay: float = 0, status: int = 200
) -> tuple:
    return (
        request_id,
        None,
        at(minute),
        at(minute + delay),
        1,
        status,
        10.0 * request_id,
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_runs_multiple_batches_and_rerun_is_noop(spark, location, places, files):
    make_df(spark, "documents", zip(range(30))).repartition(files).write.parquet(
        location
    )
    stream = replay(spark, location, "documents")
    batch_sizes = []
    for _ in range(2):
        run_batches(
            stream, places[1], lambda batch_df: batch_sizes.append(batch_df.count())
        )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 30


def test_empty_source_produces_empty_table(spark, tmp_path, deliver, places):
    (tmp_path / "serving_log").mkdir()
    empty_stream = read_stream(spark, str(tmp_path / "serving_log"), "serving_log")
    assert operations.monitor_request_stream(empty_stream, *places).isEmpty()
    hourly_df = operations.monitor_request_stream(
        deliver("serving_log", make_log_row(1, 0)), *places
    )
    assert collect_sorted_tuples(hourly_df, "requests") == [(1,)]


def test_late_change_does_not_override_newer_update_or_delete(
    spark, deliver, places, replayed
):
    location = places[0]
    embedder = CountingEmbedder(spark)
    create_index(
        make_df(spark, "code_chunks", [make_chunk(0, "a"), make_chunk(1, "b")]),
        location,
        embedder,
    )
    change_stream = deliver(
        "chunk_feed", change(5, "delete", 0), change(5, "update", 1, "new")
    )
    knowledge.sync_index_stream(change_stream, location, embedder, places[1])
    late_changes = [
        change(4, "update", key, text)
        for key, text in enumerate(["late", "late", "new"])
    ]
    for checkpoint in (places[1], replayed[1]):
        change_stream = deliver("chunk_feed", *late_changes)
        index = knowledge.sync_index_stream(
            change_stream, location, embedder, checkpoint
        )
        rows = collect_sorted_tuples(
            index.rows, "row_no", "chunk_text", "commit_version"
        )
        assert rows == [(1, "new", 5), (2, "new", 4)]
    assert embedder.texts.value == 3


def test_each_request_is_answered_once_from_latest_index(
    spark, deliver, location, places, replayed
):
    models = HashEmbedder(), CountingModel(spark)
    create_index(
        make_df(spark, "code_chunks", [make_chunk(0, "old text")]), location, models[0]
    )
    first, second = ((n, None, None, at(0), body("text")) for n in (1, 2))
    answers.answer_stream(deliver("chat_requests", first), location, *models, *places)
    update_df = make_df(spark, "chunk_feed", [change(1, "update", 0, "new text")])
    sync_index(update_df, location, models[0])
    request_stream = deliver("chat_requests", first, second)
    for paths in (places, replayed):
        answers_df = answers.answer_stream(request_stream, location, *models, *paths)
        assert collect_sorted_tuples(answers_df, "request_id", "answer") == [
            (1, "old text"),
            (2, "new text"),
        ]
    assert models[1].calls.value == 2


def test_request_is_retried_on_next_run_after_model_outage(
    spark, deliver, location, places
):
    class UnavailableModel(CountingModel):
        def reply(self, *_):
            raise ConnectionError("503")

    create_index(
        make_df(spark, "code_chunks", [make_chunk(0, "text")]), location, HashEmbedder()
    )
    request_stream = deliver(
        "chat_requests", (1, None, None, at(0), body("text")), (2,)
    )
    for model_cls, expected in (UnavailableModel, (None, "503")), (
        CountingModel,
        ("text", None),
    ):
        stream_args = location, HashEmbedder(), model_cls(spark), *places
        answers_df = answers.answer_stream(request_stream, *stream_args, resumable=True)
        rows = collect_sorted_tuples(answers_df, "request_id", "answer", "error")
        assert rows == [(1, *expected), (2, None, "malformed")]


def test_only_newer_valid_export_replaces_notebook(spark, deliver, places, replayed):
    def make_export(export_id: int, name: str, minute: int, content: str) -> tuple:
        return export_id, f"/ws/{name}/tables/{name}", at(minute), "py", content

    entries_df = make_df(
        spark, "workspace_entries", [(f"/ws/{n}/", f"{n}/") for n in "abc"]
    )
    initial_exports = [
        make_export(n, name, 5, payload("x y")) for n, name in enumerate("abc")
    ]
    export_stream = deliver("notebook_exports", *initial_exports)
    knowledge.ingest_export_stream(export_stream, entries_df, *places, max_words=1)
    export_stream = deliver(
        "notebook_exports",
        make_export(3, "a", 5, payload("z")),
        make_export(4, "b", 6, payload(" ")),
        make_export(5, "c", 4, payload("older")),
        make_export(6, "c", 9, "cut"),
    )
    for paths in (places, replayed):
        chunks_df = knowledge.ingest_export_stream(
            export_stream, entries_df, *paths, max_words=1
        )
        assert collect_sorted_tuples(chunks_df, "export_id", "chunk_text") == [
            (2, "x"),
            (2, "y"),
            (3, "z"),
        ]
    quarantine_df = StoredTable(spark, f"{places[0]}/quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "export_id", "reason") == [
        (6, "bad_base64")
    ]


@pytest.mark.parametrize("written", [False, True])
def test_restart_after_batch_failure_does_not_double_count(
    deliver, places, monkeypatch, written
):
    def failing_upsert(table, rows, original_upsert=StoredTable.upsert, **kwargs):
        if written:
            original_upsert(table, rows, **kwargs)
        raise ConnectionError("the storage is gone")

    operations.monitor_request_stream(
        deliver("serving_log", make_log_row(1, 0)), *places
    )
    log_stream = deliver(
        "serving_log",
        make_log_row(1, 0),
        make_log_row(2, 59, 11, 500),
        make_log_row(3, 59, 11.01),
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "upsert", failing_upsert)
        with pytest.raises(Exception, match="storage is gone"):
            operations.monitor_request_stream(log_stream, *places)
    hourly_df = operations.monitor_request_stream(log_stream, *places)
    assert collect_sorted_tuples(hourly_df.drop("window_start")) == [
        (2, 1, 0.5, 15.0, 20.0, 1)
    ]


def test_custom_window_counts_each_request_once_with_late_data(
    spark, deliver, places, replayed
):
    initial_rows = [make_log_row(1, 0), make_log_row(2, 7), make_log_row(3, 50_000)]
    late_rows = [make_log_row(1, 0), make_log_row(4, 1, 50_000, 500)]
    settings = {"window": timedelta(minutes=5), "lateness": timedelta(days=99)}
    operations.monitor_request_stream(
        deliver("serving_log", *initial_rows), *places, **settings
    )
    log_stream = deliver("serving_log", *late_rows)
    expected_df = monitor_requests(
        make_df(spark, "serving_log", initial_rows + late_rows), **settings
    )
    for paths in (places, replayed):
        windows_df = operations.monitor_request_stream(log_stream, *paths, **settings)
        assert_same_rows(windows_df.drop("late_requests"), expected_df)
    assert collect_sorted_tuples(expected_df, "requests", "failures") == [
        (1, 0),
        (1, 0),
        (2, 1),
    ]
    with pytest.raises(ValueError, match="kept with the settings"):
        operations.monitor_request_stream(log_stream, *places)


def test_monitor_uses_rocksdb_state_store_without_rescanning_history(
    spark, deliver, places
):
    history_stream = deliver(
        "serving_log", *(make_log_row(n, n / 50) for n in range(20_000))
    )
    operations.monitor_request_stream(history_stream, *places)
    log_stream = deliver("serving_log", make_log_row(5, 0.1), make_log_row(20_000, 0))
    original_conf = spark.conf.getAll
    with work_done(spark) as task_metrics:
        hourly_df = operations.monitor_request_stream(log_stream, *places)
    assert (task_metrics["inputRecords"], task_metrics["outputRecords"]) == (
        2,
        1,
    ) and spark.conf.getAll == original_conf
    assert hourly_df.groupBy().sum("requests").first()[0] == 20_001
    assert "RocksDB" in Path(places[1], "offsets", "1").read_text()


def test_late_rows_open_merge_split_and_retract_incidents(deliver, places):
    rule = AlarmRule(timedelta(minutes=20), timedelta(minutes=10), 0.5)
    request_ids = count()

    def process_batch(status: int, *minutes: int) -> list[tuple]:
        log_stream = deliver(
            "serving_log",
            *(make_log_row(next(request_ids), n, 0, status) for n in minutes),
        )
        rows = operations.outage_stream(log_stream, *places, rule).toArrow().to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    separate_incidents = [(at(-10), at(20), 1, 1, 1.0), (at(50), at(80), 1, 1, 1.0)]
    assert process_batch(500, 5, 65) == separate_incidents
    assert process_batch(500, 35) == [(at(-10), at(80), 3, 3, 1.0)]
    assert process_batch(200, 35, 36) == separate_incidents
    assert process_batch(200, 5, 6, 66) == [(at(50), at(80), 2, 1, 0.5)]


@pytest.mark.parametrize("window, slide", [(25, 10), (4, 6)])
def test_incidents_match_brute_force_when_window_is_not_multiple_of_slide(
    spark, window, slide
):
    rng = random.Random(5)
    events = [(rng.randrange(-300, 300), rng.random() < 0.2) for _ in range(200)]

    def get_failure_flags(start: int, end: int) -> list[bool]:
        return [failed for minute, failed in events if start <= minute < end]

    intervals = []
    for start in range(-360, 360, slide):
        failure_rate = mean(get_failure_flags(start, start + window) or [0])
        if failure_rate >= 0.3:
            incident_start, _, peak_rate = (
                intervals.pop()
                if intervals and start <= intervals[-1][1]
                else (start, 0, 0)
            )
            intervals.append(
                (incident_start, start + window, max(peak_rate, failure_rate))
            )
    log_rows = [
        make_log_row(n, minute, 0, 500 if failed else 200)
        for n, (minute, failed) in enumerate(events)
    ]
    rule = AlarmRule(timedelta(minutes=window), timedelta(minutes=slide), 0.3)
    incidents_df = find_incidents(
        count_requests_by_slot(make_df(spark, "serving_log", log_rows * 2), rule), rule
    )
    assert sorted(
        tuple(row.values()) for row in incidents_df.toArrow().to_pylist()
    ) == [
        (
            at(start),
            at(end),
            len(get_failure_flags(start, end)),
            sum(get_failure_flags(start, end)),
            peak_rate,
        )
        for start, end, peak_rate in intervals
    ]


def test_watermark_finalizes_windows_and_drops_late_rows(deliver, places):
    log_stream = deliver(
        "serving_log", make_log_row(1, 0), make_log_row(1, 0), make_log_row(2, 75)
    )
    assert collect_sorted_tuples(
        operations.finalized_windows_stream(log_stream, *places), "requests"
    ) == [(1,)]
    log_stream = deliver(
        "serving_log", make_log_row(3, 30), make_log_row(4, 70), make_log_row(5, 200)
    )
    assert collect_sorted_tuples(
        operations.finalized_windows_stream(log_stream, *places), "requests"
    ) == [(1,), (2,)]


def test_row_logged_after_window_is_finalized_counts_as_late(deliver, places):
    log_stream = deliver(
        "serving_log",
        make_log_row(1, 59, 10),
        make_log_row(2, 59, 12),
        make_log_row(3, 200),
    )
    hourly_df = operations.finalized_windows_stream(log_stream, *places)
    assert collect_sorted_tuples(hourly_df, "late_requests", "requests") == [
        (0, 1),
        (1, 0),
    ]


def test_log_replay_drops_no_rows_and_keeps_state_bounded(spark, caplog):
    with caplog.at_level("INFO", operations.__name__):
        hourly_rows = streams.closed_hours_stream(spark, data_dir("sf0.01")).collect()
    batch_metrics = [
        record.args for record in caplog.records if record.name == operations.__name__
    ]
    total_requests = sum(row.requests + row.late_requests for row in hourly_rows)
    assert len(batch_metrics) > 3 and not any(dropped for *_, dropped in batch_metrics)
    assert (
        batch_metrics[-1][1] < total_requests / 50
        and max(state_rows for _, state_rows, _ in batch_metrics) < 0.6 * total_requests
    )


def test_batch_with_late_row_scans_small_fraction_of_history(
    spark, deliver, places, configure, monkeypatch
):
    def make_ratings(*request_ids: int) -> list[tuple]:
        return [(n, n, 1, at(0), True) for n in request_ids]

    monkeypatch.setattr(stored_table, "_MAX_PARTS", 4)
    for batch_id in range(5):
        feedback_stream = deliver(
            "review_feedback",
            *make_ratings(*range(batch_id * 6000, (batch_id + 1) * 6000)),
        )
        operations.merge_feedback_stream(feedback_stream, *places)
    configure({"skewCheckBytes": 0})
    with work_done(spark) as task_metrics:
        operations.merge_feedback_stream(
            deliver("review_feedback", *make_ratings(7, 30_000)), *places
        )
    assert task_metrics["inputRecords"] < 30_000 / 20


def test_older_rating_is_counted_but_does_not_overwrite_latest(
    deliver, places, replayed
):
    newer = (1, 7, 3, at(9), None, None)
    older = (2, 7, 3, at(0), True, "fix it")
    operations.merge_feedback_stream(deliver("review_feedback", newer), *places)
    feedback_stream = deliver("review_feedback", older, newer)
    for paths in (places, replayed):
        merged_df = operations.merge_feedback_stream(feedback_stream, *paths)
        assert collect_sorted_tuples(
            merged_df, "feedback_id", "approved", "submissions"
        ) == [(1, None, 2)]


def test_late_log_row_retracts_or_updates_alert(deliver, places):
    def process_batch(request_ids, log_rows):
        request_stream = deliver(
            "chat_requests", *((n, None, None, at(0)) for n in request_ids)
        )
        alerts_df = operations.unanswered_request_stream(
            request_stream, deliver("serving_log", *log_rows), *places
        )
        return collect_sorted_tuples(alerts_df, "request_id", "reason")

    assert process_batch([1, 2], [make_log_row(3, 0, 10.01)]) == [
        (1, "never_logged"),
        (2, "never_logged"),
    ]
    assert process_batch([3], [make_log_row(1, 0, 10), make_log_row(2, 0, 0, 500)]) == [
        (2, "failed"),
        (3, "logged_late"),
    ]


def test_late_root_span_completes_trace(deliver, places, any_size):
    child = (2, 9, 1, None, "retry", at(1), at(2))
    root = (1, 9, None, None, "chain", at(0), at(3))
    traces_df = operations.assemble_trace_stream(deliver("trace_spans", child), *places)
    assert collect_sorted_tuples(traces_df, "step_names", "complete") == [
        (["retry"], False)
    ]
    traces_df = operations.assemble_trace_stream(
        deliver("trace_spans", root, child), *places
    )
    assert collect_sorted_tuples(traces_df, "step_names", "complete") == [
        (["chain", "retry"], True)
    ]


def test_sessionization_is_independent_of_arrival_order(spark, deliver, places):
    rng = random.Random(3)
    rows = [
        (n, rng.choice([None, 1, 2]), n % 3, at(rng.randrange(900))) for n in range(90)
    ]
    delayed_rows = sorted(
        rows, key=lambda row: row[3] + timedelta(minutes=rng.randrange(200))
    )
    for start in range(0, 90, 23):
        request_stream = deliver("chat_requests", *delayed_rows[start : start + 25])
        sessions_df = operations.chat_session_stream(request_stream, *places)
    assert_same_rows(
        sessions_df,
        sessionize_activity(
            aggregate_slot_activity(make_df(spark, "chat_requests", rows))
        ),
    )


def test_late_request_merges_two_sessions(deliver, places, replayed, any_size):
    def append_requests(*minutes):
        return deliver("chat_requests", *((n, n % 2, 1, at(n)) for n in minutes))

    assert (
        operations.chat_session_stream(
            append_requests(0, 30, 31, 80, 200), *places
        ).count()
        == 4
    )
    schema = (
        "user_id long, session_start timestamp, session_end timestamp, requests long"
    )
    merged_sessions = [
        (1, at(0), at(0), 1, 1),
        (1, at(30), at(80), 4, 2),
        (1, at(190), at(200), 2, 1),
    ]
    for paths in (places, replayed):
        sessions_df = operations.chat_session_stream(append_requests(55, 190), *paths)
        assert_same_rows(
            sessions_df,
            make_arrow_table(f"{schema}, conversations long", merged_sessions),
        )
