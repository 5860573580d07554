"""Tests for reports, using small synthetic inputs and hand-computed expected results."""

from codelore.operators.changes import stale_citations
from codelore.operators.feedback import compute_judged_precision
from codelore.operators.monitoring import cold_starts
from codelore.operators.traces import step_self_time
from tests.building import at, change, make_chunk, make_df, collect_sorted_tuples

MINUTE_US = 60_000_000


def test_self_time_merges_overlapping_child_spans_and_clips_to_parent(spark):
    def make_span(
        span_id: int, parent_id: int | None, user_id: int | None, start: int, end: int
    ) -> tuple:
        return (
            span_id,
            9,
            parent_id,
            user_id,
            "step" if parent_id else "chain",
            at(start),
            at(end),
        )

    # Child spans cover minutes 1-5 and 8-10 of the parent; the last span ends before it starts.
    spans = [
        make_span(1, None, 7, 0, 10),
        make_span(2, 1, 7, 1, 4),
        make_span(3, 1, 7, 3, 5),
    ] * 2
    spans += [make_span(4, 1, None, 8, 15), make_span(5, 1, 7, 7, 6)]
    report_df = step_self_time(make_df(spark, "trace_spans", spans))
    assert collect_sorted_tuples(
        report_df, "step_name", "spans", "total_us", "self_us"
    ) == [
        ("chain", 1, 10 * MINUTE_US, 4 * MINUTE_US),
        ("step", 2, 5 * MINUTE_US, 5 * MINUTE_US),
    ]


def test_citation_is_stale_until_change_is_reverted(spark):
    feed = [
        change(10, "update", 0, "edited"),
        change(20, "update", 0, "text"),
        change(30, "update", 0, "edited", name="moved"),
        change(40, "delete", 0),
    ]
    served_passages = [
        (minute, 1, 0, None, None, at(minute)) for minute in (9, 10, 25, 35, 40, 40)
    ]
    stale_df = stale_citations(
        make_df(
            spark,
            "served_passages",
            [*served_passages, (50, 1, 77, None, None, at(50))],
        ),
        make_df(spark, "code_chunks", [make_chunk(0, "text")]),
        make_df(spark, "chunk_feed", feed),
    )
    assert collect_sorted_tuples(
        stale_df, "request_id", "staleness", "commit_version"
    ) == [
        (10, "edited", 10),
        (35, "other_document", 30),
        (40, "deleted", 40),
    ]


def test_precision_uses_majority_vote_of_latest_judgments(spark):
    def make_rating(
        feedback_id: int, request_id: int, reviewer_id: int, *judgments: tuple
    ) -> tuple:
        return (
            feedback_id,
            request_id,
            reviewer_id,
            at(feedback_id),
            None,
            None,
            list(judgments),
        )

    ratings = [
        make_rating(1, 1, 5, (1, False), (2, False)),
        make_rating(2, 1, 5, (1, False), (1, True), (2, True)),
        make_rating(3, 1, 6, (2, False), (3, True)),
        make_rating(4, 2, 5, (1, False), (1, None)),
    ]
    report_df = compute_judged_precision(
        make_df(spark, "review_feedback", ratings),
        make_df(spark, "served_passages", [(1, 1), (1, 2), (2, 1), (3, 1)]),
        make_df(spark, "serving_log", [(n, None, at(0), at(0), 4) for n in (1, 2)]),
    )
    columns = (
        "chain_version",
        "hit_rank",
        "served",
        "judged",
        "relevant",
        "precision_rate",
    )
    assert collect_sorted_tuples(report_df, *columns) == [
        (0, 1, 1, 0, 0, None),
        (4, 1, 2, 2, 1, 0.5),
        (4, 2, 1, 0, 0, None),
    ]


def test_cold_start_requires_more_than_30_idle_minutes(spark):
    request_minutes = {1: 0, 2: 30, 4: 60.5, 3: 60.5, 5: 3000}
    log_rows = [
        (n, None, at(minute), at(minute), 1, 200, 10.0 * n)
        for n, minute in request_minutes.items()
    ]
    cold_starts_df = cold_starts(make_df(spark, "serving_log", log_rows * 2))
    assert collect_sorted_tuples(
        cold_starts_df, "request_id", "idle_seconds", "latency_ms"
    ) == [
        (3, 1830.0, 30.0),
        (5, 176_370.0, 50.0),
    ]
