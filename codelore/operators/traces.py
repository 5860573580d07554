"""Call tree, latency and failure analysis for the spans logged by the deployed chain.

A span's parent is the span in the same request whose span_id matches its parent_span_id.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    unix_micros,
)

from codelore.functions.times import micros_between, utc_day
from codelore.operators.materialize import Measured, measure
from codelore.operators.running import with_running_aggregate
from codelore.operators.skew import skew_lookup_join

_SPAN_KEY = ["request_id", "span_id"]
_PARENT_KEY = ["request_id", "parent_span_id"]
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def build_trace_tree(spans: DataFrame) -> DataFrame:
    """Return each span's root_span_id, depth and step_path, or nulls if no root is reachable.

    Uses pointer jumping: each iteration joins a span's partial path to that of its next ancestor,
    so a tree of depth d takes log2(d) iterations. If an iteration resolves no new spans, the
    remaining ones can never reach a root: their ancestors are missing or form a cycle.
    """
    base_paths = spans.select(
        *_SPAN_KEY,
        "parent_span_id",
        col("span_id").alias("root_span_id"),
        lit(0).cast("long").alias("depth"),
        col("step_name").alias("step_path"),
    )
    at_root = isnull("parent_span_id")
    initial_paths = paths = measure(base_paths.distinct(), rooted=count_if(at_root))
    resolved_dfs = [paths.df.where(at_root)]
    num_partitions = paths.df.rdd.getNumPartitions()
    while 0 < paths.figures["rooted"] < paths.rows:
        known_paths = reduce(
            DataFrame.unionByName, resolved_dfs[:-1], paths.df
        ).coalesce(num_partitions)
        paths = measure(
            _extend_ancestor_paths(paths.where(~at_root), known_paths),
            rooted=count_if(at_root),
        )
        resolved_dfs.append(paths.df.where(at_root))
    resolved_paths = reduce(DataFrame.unionByName, resolved_dfs).drop(
        "request_id", "parent_span_id"
    )
    return initial_paths.df.select("span_id", "request_id").join(
        resolved_paths, "span_id", "left"
    )


def summarize_traces(spans: DataFrame) -> DataFrame:
    """Aggregate deduplicated spans into one summary row per request.

    A trace is complete if it has exactly one root, no missing parents and no unfinished spans.
    """
    steps = sort_array(collect_list(struct("started_at", "span_id", "step_name")))
    missing_parents = array_except(collect_set("parent_span_id"), steps["span_id"])
    is_complete = (
        (count_if(isnull("parent_span_id")) == 1)
        & (count_if(isnull("ended_at")) == 0)
        & (size(missing_parents) == 0)
    )
    return spans.groupBy("request_id").agg(
        count("*").alias("spans"),
        count_if(col("span_status") == "ERROR").alias("failed_spans"),
        count_if(col("step_name") == "retry").alias("retries"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        steps["step_name"].alias("step_names"),
        is_complete.alias("complete"),
    )


def estimate_step_latency(spans: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate median and tail latency per step and UTC day using approximate percentiles."""
    durations = _filter_valid_durations(spans).select(
        "span_id",
        utc_day("started_at").alias("day"),
        "step_name",
        (micros_between("started_at", "ended_at") / 1000).alias("ms"),
    )
    percentiles = percentile_approx(
        "ms", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        durations.distinct()
        .groupBy("day", "step_name")
        .agg(
            count("*").alias("spans"),
            *(percentiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max("ms").alias("max_ms"),
        )
    )


def step_self_time(spans: DataFrame) -> DataFrame:
    """Sum total_us and self_us (time not covered by child spans) per non-null user and step.

    Children are ordered by start time, and each is trimmed to the interval after the latest end
    of its earlier siblings. The resulting intervals are disjoint, so they can be clipped to the
    parent span and summed independently on any partition.
    """
    timed_spans = _filter_valid_durations(spans).select(
        *_SPAN_KEY,
        "parent_span_id",
        "user_id",
        "step_name",
        unix_micros("started_at").alias("start"),
        unix_micros("ended_at").alias("end"),
    )
    user_spans = (
        timed_spans.dropna(subset=["user_id"])
        .drop("parent_span_id")
        .dropDuplicates(_SPAN_KEY)
    )
    children = timed_spans.select(
        "request_id", col("parent_span_id").alias("span_id"), "start", "end"
    )
    children = children.dropna()
    child_intervals = (
        with_running_aggregate(
            children, "max", {"reach": col("end")}, ["start", "end"], _SPAN_KEY
        )
        .withColumns({"part_start": greatest("start", "reach"), "part_end": col("end")})
        .where(col("part_start") < col("part_end"))
        .select(*_SPAN_KEY, "part_start", "part_end")
    )
    overlap = greatest(
        least("part_end", "end") - greatest("part_start", "start"), lit(0)
    )
    group_cols = ["user_id", "step_name"]
    child_time = skew_lookup_join(
        child_intervals, user_spans, _SPAN_KEY, keys_like=children
    )
    child_time = child_time.select(*group_cols, overlap.alias("covered"))
    durations = user_spans.select(
        *group_cols, (col("end") - col("start")).alias("length")
    )
    return (
        durations.unionByName(child_time, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count("length").alias("spans"),
            F.sum("length").alias("total_us"),
            (F.sum("length") - coalesce(F.sum("covered"), lit(0))).alias("self_us"),
        )
    )


def count_root_failures(spans: DataFrame) -> DataFrame:
    """Count root-cause failures (failed spans with no failed child) per UTC day, step and kind.

    Retry spans are excluded because they repeat a failure rather than cause it.
    """
    failed_spans = spans.where(
        (col("span_status") == "ERROR") & (col("step_name") != "retry")
    )
    failed_children = failed_spans.where(col("parent_span_id") != col("span_id"))
    parent_keys = failed_children.select(
        "request_id", col("parent_span_id").alias("span_id")
    ).distinct()
    candidates = failed_spans.select(
        *_SPAN_KEY,
        "user_id",
        utc_day("started_at").alias("day"),
        "step_name",
        coalesce("failure.kind", lit("unknown")).alias("failure_kind"),
    )
    root_causes = candidates.distinct().join(parent_keys, _SPAN_KEY, "left_anti")
    return root_causes.groupBy("day", "step_name", "failure_kind").agg(
        count("*").alias("origins"),
        count_distinct("request_id").alias("requests"),
        count_distinct("user_id").alias("users"),
        F.min("request_id").alias("example_request_id"),
    )


def _filter_valid_durations(spans: DataFrame) -> DataFrame:
    return spans.where(col("ended_at") >= col("started_at"))


def _extend_ancestor_paths(
    unresolved_paths: Measured, known_paths: DataFrame
) -> DataFrame:
    """Prepend the next ancestor's path to each path, dropping paths whose ancestor is missing."""
    ancestor_paths = known_paths.select(
        "request_id",
        col("span_id").alias("parent_span_id"),
        struct("parent_span_id", "root_span_id", "depth", "step_path").alias("above"),
    )
    return skew_lookup_join(unresolved_paths, ancestor_paths, _PARENT_KEY).select(
        *_SPAN_KEY,
        "above.parent_span_id",
        "above.root_span_id",
        (col("above.depth") + 1 + col("depth")).alias("depth"),
        concat_ws("/", "above.step_path", "step_path").alias("step_path"),
    )
