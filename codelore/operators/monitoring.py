"""Health metrics for the deployed endpoint, computed from its requests and serving log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    lit,
    nvl,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from codelore.functions.times import HOUR, micros, micros_between, period_start
from codelore.functions.values import finite, ratio
from codelore.operators.chain import parse_answer, validate_requests
from codelore.operators.feedback import approval_rate, summarize_feedback
from codelore.operators.materialize import materialize
from codelore.operators.running import with_offsets
from codelore.operators.skew import skew_lookup_join, spread

ALLOWED_LATENESS = timedelta(minutes=10)


def has_failed() -> Column:
    """Return whether a logged request was unsuccessful, including client disconnects."""
    return ~col("status_code").eqNullSafe(200)


def parse_logged_answers(log: DataFrame) -> DataFrame:
    """Deduplicate the log by request_id and parse each JSON reply with `chain.parse_answer`."""
    return parse_answer(spread(log, "request_id").dropDuplicates(["request_id"]))


def monitor_requests(
    log: DataFrame, lateness: timedelta = ALLOWED_LATENESS, window: timedelta = HOUR
) -> DataFrame:
    """Report requests, failures, error rate and latency for each `window` of requested_at.

    Windows are aligned to the Unix epoch (UTC) and keyed by window_start. In batch mode every
    request is included. In streaming mode a watermark of `lateness` closes each window and bounds
    the state. A row logged after its window closes is counted only in the `late_requests` of the
    next window to close, so no rows are dropped if the stream is ordered by logged_at.
    """
    events = log.withColumn("at", col("requested_at"))
    is_on_time = lit(True)
    if log.isStreaming:
        lateness_cutoff = timestamp_micros(unix_micros("logged_at") - micros(lateness))
        events = log.withColumn("at", greatest("requested_at", lateness_cutoff))
        events = events.withWatermark("at", f"{micros(lateness)} microseconds")
        is_on_time = period_start("requested_at", window) == period_start("at", window)
    events = events.select(
        "request_id", "at", "requested_at", "status_code", "latency_ms"
    )
    deduplicated = events.dropDuplicates(["request_id", "at"])
    report = deduplicated.groupBy(F.window("at", f"{micros(window)} microseconds")).agg(
        *_window_aggregates(is_on_time)
    )
    report = report.select(
        col("window.start").alias("window_start"), *report.columns[1:]
    )
    return report if log.isStreaming else report.drop("late_requests")


def monitor_timely_requests(
    log: DataFrame, lateness: timedelta = ALLOWED_LATENESS, window: timedelta = HOUR
) -> DataFrame:
    """Like `monitor_requests`, but use only each row's own timestamps, in batch or streaming mode.

    A row logged more than `lateness` after the end of its window is counted only in that window's
    `late_requests`. In streaming mode windows never close, and the state retains every request_id.
    """
    window_start = period_start("requested_at", window)
    is_on_time = micros_between(window_start, "logged_at") <= micros(window + lateness)
    events = log.select(
        "request_id", "requested_at", "logged_at", "status_code", "latency_ms"
    )
    deduplicated = events.dropDuplicates(["request_id"])
    return deduplicated.groupBy(window_start.alias("window_start")).agg(
        *_window_aggregates(is_on_time)
    )


def alert_reason(max_log_delay: timedelta = ALLOWED_LATENESS) -> Column:
    """Return the alert reason for a request joined with its log row, or null if there is none."""
    return (
        when(isnull("logged_at"), "never_logged")
        .when(has_failed(), "failed")
        .when(
            micros_between("received_at", "logged_at") > micros(max_log_delay),
            "logged_late",
        )
    )


def cold_starts(
    log: DataFrame, idle_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the first request after each idle period longer than `idle_threshold`.

    Only the first request in a time bucket of that length can qualify, so the window function runs
    over one row per bucket (17,520 a year by default) regardless of request volume.
    """
    buckets = log.groupBy(
        period_start("requested_at", idle_threshold).alias("slot")
    ).agg(
        F.min(struct("requested_at", "request_id", "latency_ms")).alias("first"),
        F.max("requested_at").alias("last_at"),
    )
    idle_micros = micros_between("idle_from", "first.requested_at")
    return (
        buckets.withColumn("idle_from", lag("last_at").over(Window.orderBy("slot")))
        .where(idle_micros > micros(idle_threshold))
        .select(
            "first.request_id",
            "idle_from",
            col("first.requested_at").alias("woke_at"),
            (idle_micros / 1e6).alias("idle_seconds"),
            "first.latency_ms",
        )
    )


def compare_chain_versions(log: DataFrame, feedback: DataFrame) -> DataFrame:
    """Report error rate, median latency, token usage and approval rate for each chain_version."""
    requests = parse_logged_answers(log).select(
        "request_id",
        zeroifnull("chain_version").alias("chain_version"),
        has_failed().alias("failed"),
        when(~has_failed(), finite("latency_ms")).alias("latency_ms"),
        zeroifnull("prompt_tokens").alias("prompt_tokens"),
        zeroifnull("completion_tokens").alias("completion_tokens"),
        (col("finish_reason") == "length").alias("cut"),
    )
    requests = materialize(requests)
    with_feedback = requests.join(summarize_feedback(feedback), "request_id", "left")
    totals = with_feedback.groupBy("chain_version").agg(
        count("*").alias("requests"),
        avg(col("failed").cast("double")).alias("error_rate"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        count_if("cut").alias("cut_replies"),
        approval_rate(F.sum("approvals"), F.sum("rejections")),
    )
    medians = compute_exact_medians(requests, "chain_version", "latency_ms")
    report = totals.join(medians, "chain_version", "left")
    return report.select(*totals.columns[:3], "median_latency_ms", *totals.columns[3:])


def compute_exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the exact median of each group's non-null values as median_<value_col>.

    Uses cumulative counts, because Spark's `median` collects an entire group in a single task.
    """
    value_counts = df.dropna(subset=[value_col]).groupBy(group_col, value_col).count()
    group_sizes = value_counts.groupBy(group_col).agg(F.sum("count").alias("size"))
    with_sizes = skew_lookup_join(value_counts, group_sizes, [group_col], keys_like=df)
    ranked = with_offsets(
        with_sizes,
        {"below": col("count")},
        [value_col],
        [group_col],
        keys_like=value_counts,
    )
    count_below = col("below")
    group_size = col("size")
    median_rows = ranked.where(
        (2 * count_below <= group_size)
        & (2 * (count_below + col("count")) >= group_size)
    )
    return median_rows.groupBy(group_col).agg(
        avg(value_col).alias(f"median_{value_col}")
    )


def build_request_records(
    requests: DataFrame, log: DataFrame, served_hits: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return one row per request with its question, outcome, answer, sources and feedback counts."""
    questions = validate_requests(requests).select(
        "request_id", "received_at", "question"
    )
    outcomes = parse_logged_answers(log).select(
        "request_id", "status_code", "latency_ms", "answer"
    )
    citations = (
        served_hits.select("request_id", "hit_rank", "doc_uri").dropna().distinct()
    )
    ranked_hits = sort_array(collect_list(struct("hit_rank", "doc_uri")))
    sources = citations.groupBy("request_id").agg(
        ranked_hits["doc_uri"].alias("doc_uris")
    )
    feedback_counts = summarize_feedback(feedback).select(
        "request_id", "approvals", "rejections"
    )
    return (
        questions.join(outcomes, "request_id", "left")
        .join(sources, "request_id", "left")
        .join(feedback_counts, "request_id", "left")
        .withColumn("doc_uris", nvl("doc_uris", array()))
        .fillna(0, ["approvals", "rejections"])
    )


def _window_aggregates(is_on_time: Column) -> list[Column]:
    """Return per-window aggregates over on-time rows, plus the count of late rows."""
    request_count = count_if(is_on_time)
    failure_count = count_if(is_on_time & has_failed())
    latency = when(is_on_time, finite("latency_ms"))
    return [
        request_count.alias("requests"),
        failure_count.alias("failures"),
        ratio(failure_count, request_count).alias("error_rate"),
        avg(latency).alias("mean_latency_ms"),
        F.max(latency).alias("max_latency_ms"),
        count_if(~is_on_time).alias("late_requests"),
    ]
