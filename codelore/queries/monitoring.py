"""Queries that monitor the health and usage of the deployed assistant."""

from pyspark.sql import DataFrame, SparkSession

from codelore.operators import monitoring, usage
from codelore.operators.chain import get_valid_questions
from codelore.plans.request_log import RawLogs, load_period
from codelore.queries.defaults import CUTOFF
from codelore.session import new_temp_path
from codelore.sources.tables import read_table, read_tables


def monitor_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly request count, error rate and latency."""
    hourly_metrics = monitoring.monitor_requests(
        read_table(spark, data_dir, "serving_log")
    )
    return hourly_metrics.withColumnRenamed("window_start", "hour_start")


def build_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs up to the cutoff into one row per request, then upsert the later records."""
    table_names = "chat_requests", "serving_log", "served_passages", "review_feedback"
    logs = RawLogs(*read_tables(spark, data_dir, *table_names))
    location = new_temp_path(spark, "requests")
    load_period(logs, location, end=CUTOFF)
    return load_period(logs, location, start=CUTOFF)


def compare_chain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed chain versions on errors, latency, token usage and approval rate."""
    tables = read_tables(spark, data_dir, "serving_log", "review_feedback")
    return monitoring.compare_chain_versions(*tables)


def cold_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requests that arrived after the endpoint was idle for more than 30 minutes."""
    return monitoring.cold_starts(read_table(spark, data_dir, "serving_log"))


def frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 most frequently asked questions."""
    requests = read_table(spark, data_dir, "chat_requests")
    return usage.rank_frequent_questions(
        get_valid_questions(requests, "user_id", "received_at")
    )


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions for which retrieval never returned a high-scoring passage."""
    requests, served = read_tables(spark, data_dir, "chat_requests", "served_passages")
    return usage.find_knowledge_gaps(get_valid_questions(requests), served)


def document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retrieval counts for each indexed notebook, including those never retrieved."""
    return usage.compute_document_coverage(
        *read_tables(spark, data_dir, "code_chunks", "served_passages")
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time active users, and daily conversation counts."""
    return usage.estimate_active_users(read_table(spark, data_dir, "chat_requests"))
