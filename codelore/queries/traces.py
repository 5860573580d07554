"""Queries over the trace spans of the deployed chain."""

from pyspark.sql import DataFrame, SparkSession

from codelore.operators import traces
from codelore.sources.tables import read_table


def trace_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each span's position in its request's call tree."""
    return traces.build_trace_tree(read_table(spark, data_dir, "trace_spans"))


def step_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each step's median and tail latency per day."""
    return traces.estimate_step_latency(read_table(spark, data_dir, "trace_spans"))


def step_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate self time by user and step, excluding time covered by child spans."""
    return traces.step_self_time(read_table(spark, data_dir, "trace_spans"))


def failure_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count root-cause failures by day, step and failure kind."""
    return traces.count_root_failures(read_table(spark, data_dir, "trace_spans"))
