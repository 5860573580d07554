"""Backfill queries that replay a stored table through a streaming job and return its output."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from codelore.operators.skew import choose_partition_count
from codelore.queries.defaults import (
    CHAT_MODEL,
    EMBEDDER,
    row_nos,
    store_deployed_index,
)
from codelore.session import changed_setting, new_temp_path
from codelore.sources.tables import read_table, table_path
from codelore.streaming import answers, knowledge, operations
from codelore.streaming.runner import replay, replay_in_order


def sync_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in micro-batches and return the updated index."""
    feed = _replay_table(spark, data_dir, "chunk_feed")
    index_path = store_deployed_index(spark, data_dir)
    index = knowledge.sync_index_stream(
        feed, index_path, EMBEDDER, new_temp_path(spark, "progress")
    )
    return index.rows.drop("vector_source")


def answer_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each incoming chat request exactly once."""
    requests = _replay_table(spark, data_dir, "chat_requests")
    stream_paths = _new_stream_paths(spark, "answers")
    index_path = store_deployed_index(spark, data_dir)
    answers_df = answers.answer_stream(
        requests, index_path, EMBEDDER, CHAT_MODEL, *stream_paths
    )
    return answers_df.select("request_id", "question", row_nos(), "answer", "error")


def ingest_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each notebook's chunks as its exports arrive."""
    exports = _replay_table(spark, data_dir, "notebook_exports")
    entries = read_table(spark, data_dir, "workspace_entries")
    return knowledge.ingest_export_stream(
        exports, entries, *_new_stream_paths(spark, "notebook-chunks")
    )


def monitor_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly serving log metrics, counting rows over ten minutes late separately."""
    log = _replay_table(spark, data_dir, "serving_log")
    with _override_state_partitions(read_table(spark, data_dir, "serving_log")):
        hourly_metrics = operations.monitor_request_stream(
            log, *_new_stream_paths(spark, "hours")
        )
    return hourly_metrics.withColumnRenamed("window_start", "hour_start")


def outage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one incident per contiguous run of one-hour windows with an error rate >= 25%."""
    log = _replay_table(spark, data_dir, "serving_log")
    with _override_state_partitions(read_table(spark, data_dir, "serving_log")):
        return operations.outage_stream(log, *_new_stream_paths(spark, "incidents"))


def closed_hours_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit metrics for each hourly window finalized by a ten-minute watermark.

    The stored log is replayed in several batches, in write order.
    """
    log_path = table_path(data_dir, "serving_log")
    stream_paths = _new_stream_paths(spark, "closed-hours")
    for log in replay_in_order(
        spark, log_path, "serving_log", greatest("logged_at", "requested_at")
    ):
        hourly_metrics = operations.finalized_windows_stream(log, *stream_paths)
    return hourly_metrics.withColumnRenamed("window_start", "hour_start")


def merge_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings, keeping the latest per reviewer and request."""
    ratings = _replay_table(spark, data_dir, "review_feedback")
    return operations.merge_feedback_stream(
        ratings, *_new_stream_paths(spark, "ratings")
    )


def unanswered_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each request without a successful log row within ten minutes."""
    requests, log = (
        _replay_table(spark, data_dir, name)
        for name in ("chat_requests", "serving_log")
    )
    return operations.unanswered_request_stream(
        requests, log, *_new_stream_paths(spark, "alerts")
    )


def assemble_trace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spans into one trace summary per request, regardless of arrival order."""
    spans = _replay_table(spark, data_dir, "trace_spans")
    return operations.assemble_trace_stream(spans, *_new_stream_paths(spark, "traces"))


def chat_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's incoming requests with a 30-minute inactivity gap."""
    requests = _replay_table(spark, data_dir, "chat_requests")
    return operations.chat_session_stream(
        requests, *_new_stream_paths(spark, "sessions")
    )


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(spark, table_path(data_dir, table_name), table_name)


def _override_state_partitions(df: DataFrame) -> AbstractContextManager[None]:
    return changed_setting(
        df.sparkSession, "spark.sql.shuffle.partitions", choose_partition_count(df)
    )


def _new_stream_paths(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return new paths for a stream's output table and checkpoint."""
    base_path = new_temp_path(spark, prefix)
    return f"{base_path}/table", f"{base_path}/progress"
