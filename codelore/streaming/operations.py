"""Streaming jobs that monitor the deployed assistant. Each returns its table at `location`."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from codelore.functions.times import HOUR, micros
from codelore.operators.feedback import RATING_KEY, rating_histories
from codelore.operators.materialize import gauge, measure
from codelore.operators.monitoring import (
    ALLOWED_LATENESS,
    alert_reason,
    monitor_requests,
    monitor_timely_requests,
)
from codelore.operators.outages import AlarmRule, find_incidents, count_requests_by_slot
from codelore.operators.skew import build_key_filter
from codelore.operators.traces import summarize_traces
from codelore.operators.usage import (
    SESSION_GAP,
    sessionize_activity,
    aggregate_slot_activity,
)
from codelore.sources.stored_table import StoredTable
from codelore.streaming.runner import (
    upsert_aggregates,
    upsert_summaries,
    materialize_stream,
    record_and_get_pending_events,
)

_log = logging.getLogger(__name__)


def monitor_request_stream(
    request_log: DataFrame,
    location: str,
    checkpoint: str,
    lateness: timedelta = ALLOWED_LATENESS,
    window: timedelta = HOUR,
) -> DataFrame:
    """Maintain metrics for every window, including open ones, counting late log rows separately.

    Each request is counted once, no matter how late it or a duplicate arrives.
    """
    metrics = monitor_timely_requests(request_log, lateness, window)
    settings = {"window": micros(window), "lateness": micros(lateness)}
    return upsert_aggregates(metrics, "window_start", settings, location, checkpoint)


def outage_stream(
    request_log: DataFrame,
    location: str,
    checkpoint: str,
    rule: AlarmRule = AlarmRule(),
) -> DataFrame:
    """Maintain one row per incident, including ongoing ones, refreshed after every batch.

    The stream stores request counts per time slot and recomputes incidents from them, so late rows
    can open, merge, split or retract incidents without leaving stale ones behind.
    """

    def refresh_incidents(slots: DataFrame) -> None:
        incidents_table = StoredTable(slots.sparkSession, location, ["incident_start"])
        incidents_table.replace(find_incidents(slots, rule))

    counts = count_requests_by_slot(request_log, rule)
    settings = {"slot": micros(rule.slot)}
    upsert_aggregates(
        counts,
        "slot_start",
        settings,
        f"{location}/slots",
        checkpoint,
        refresh_incidents,
    )
    return StoredTable(request_log.sparkSession, location).read()


def finalized_windows_stream(
    request_log: DataFrame,
    location: str,
    checkpoint: str,
    lateness: timedelta = ALLOWED_LATENESS,
    window: timedelta = HOUR,
) -> DataFrame:
    """Append the final metrics of each `window` (hourly by default) once the watermark passes it.

    This is a cheaper alternative to `monitor_request_stream`: it keeps state only for open windows
    and never updates a closed one. Rows that arrive out of logged_at order after their window has
    closed are dropped, and the count is logged as a warning.
    """
    metrics = monitor_requests(request_log, lateness, window)
    writer = metrics.writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(availableNow=True).start(location)
    query.awaitTermination()
    for progress in query.recentProgress:
        state_rows = sum(state.numRowsTotal for state in progress.stateOperators)
        dropped_rows = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        level = logging.WARNING if dropped_rows else logging.INFO
        _log.log(
            level,
            "batch %d: %d rows of state, %d rows dropped",
            progress.batchId,
            state_rows,
            dropped_rows,
        )
    return request_log.sparkSession.read.schema(metrics.schema).parquet(location)


def merge_feedback_stream(
    feedback: DataFrame, location: str, checkpoint: str
) -> DataFrame:
    """Maintain the current rating and the number of ratings per user and request."""
    ratings = feedback.drop("passage_marks")
    return upsert_summaries(ratings, RATING_KEY, rating_histories, location, checkpoint)


def assemble_trace_stream(
    spans: DataFrame, location: str, checkpoint: str
) -> DataFrame:
    """Maintain one trace summary per request, updating it when late spans arrive."""
    projected_spans = spans.drop("user_id", "failure")
    return upsert_summaries(
        projected_spans, ["request_id"], summarize_traces, location, checkpoint
    )


def unanswered_request_stream(
    requests: DataFrame,
    request_log: DataFrame,
    location: str,
    checkpoint: str,
    timeout: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Match requests to their log rows, and return alerts for those not answered within `timeout`.

    The table stores whichever of the request and its log row have arrived. Alerts are the rows with
    a non-null `reason`, so a late log row updates or clears the alert in the same upsert.
    """
    received_df = requests.select("request_id", "user_id", "received_at")
    logged_df = request_log.select("request_id", "logged_at", "status_code")
    events = received_df.unionByName(logged_df, allowMissingColumns=True)

    def merge_batch(batch_df: DataFrame) -> None:
        matches_table = StoredTable(batch_df.sparkSession, location, ["request_id"])
        if matches_table.exists:
            batch_df = batch_df.unionByName(
                matches_table.rows_for(batch_df.select("request_id")).drop("reason")
            )
        merged_df = batch_df.groupBy("request_id").agg(
            *(F.max(c).alias(c) for c in events.columns[1:])
        )
        reason = when(isnotnull("received_at"), alert_reason(timeout))
        matches_table.upsert(merged_df.withColumn("reason", reason))

    alerts = materialize_stream(events, merge_batch, location, checkpoint).dropna(
        subset=["reason"]
    )
    return alerts.select(*received_df.columns, "reason", "logged_at", "status_code")


def chat_session_stream(
    requests: DataFrame, location: str, checkpoint: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Maintain each user's sessions, including open ones. A late request may merge two sessions."""

    def merge_batch(batch_df: DataFrame) -> None:
        sessions_table = StoredTable(
            batch_df.sparkSession, location, ["user_id", "session_start"]
        )
        activity_table = StoredTable(
            batch_df.sparkSession, f"{sessions_table.location}/activity"
        )
        pending_df, progress = record_and_get_pending_events(
            batch_df, "request_id", activity_table
        )
        activity_table.append(aggregate_slot_activity(pending_df, gap), **progress)
        if sessions_table.exists:
            _rebuild_sessions(sessions_table, activity_table.read(), batch_df, gap)
        else:
            sessions_table.replace(sessionize_activity(activity_table.read(), gap))

    return materialize_stream(
        requests.dropna(subset=["user_id"]).drop("body"),
        merge_batch,
        location,
        checkpoint,
    )


def _rebuild_sessions(
    sessions_table: StoredTable,
    activity: DataFrame,
    batch_df: DataFrame,
    gap: timedelta,
) -> None:
    """For the batch's users, recompute sessions ending after its earliest request minus `gap`."""
    batch_stats = gauge(
        batch_df.select("user_id", "received_at"),
        first=F.min(unix_micros("received_at")),
    )
    if not batch_stats.rows:
        return
    user_filter = build_key_filter(batch_df.select("user_id"))
    earliest_micros = batch_stats.figures["first"]
    is_affected = col("session_end") > timestamp_micros(
        lit(earliest_micros - micros(gap))
    )
    affected_keys = user_filter(sessions_table.read().where(is_affected)).select(
        *sessions_table.key
    )
    affected_keys = measure(
        affected_keys,
        first=least(F.min(unix_micros("session_start")), lit(earliest_micros)),
    )
    rebuild_from = timestamp_micros(lit(affected_keys.figures["first"]))
    rebuilt_df = sessionize_activity(
        user_filter(activity.where(col("last_at") >= rebuild_from)), gap
    )
    sessions_table.upsert(rebuilt_df.where(is_affected), remove=affected_keys.df)
