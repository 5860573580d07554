"""Running aggregates that never process a whole table or a skewed group in a single task.

A window function sorts each group in one task. Large groups are instead range-partitioned by the
sort order; the window runs within each range, and the range totals are carried forward. Spark
resamples range boundaries on each evaluation, so the partitioned rows are always checkpointed.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    from_json,
    greatest,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from codelore.operators.materialize import Measured, materialize, measure
from codelore.operators.skew import hot_key_splits
from codelore.session import get_shuffle_partitions

Order = Sequence[Column | str]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Each aggregate function, paired with a function that merges two partial results, ignoring nulls.
_AGGREGATES = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def compute_global_offsets(
    df: DataFrame, lengths: Mapping[str, Column], order_by: Order
) -> Measured:
    """Add the exclusive prefix sum of each named, non-null integer length over the whole table.

    A length of 1 numbers the rows consecutively from 0. `order_by` must be unique per row.
    """
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {name: F.sum(name).over(running_window) for name in lengths}
    is_last = lead("_range").over(range_window).isNull()
    total = when(
        is_last, struct("_range", *(sums[name].alias(name) for name in lengths))
    )
    partitioned = (
        df.withColumns(dict(lengths))
        .repartitionByRange(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumns(
            {"_total": total, **{name: sums[name] - col(name) for name in lengths}}
        )
    )
    # Only one total per partition is collected to the driver.
    partitioned = measure(partitioned, totals=collect_set("_total"))
    totals = {row["_range"]: row for row in partitioned.figures["totals"]}

    def add_partition_offset(name: str) -> Column:
        range_sums = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        offsets = from_json(
            lit(json.dumps(list(accumulate(range_sums, initial=0)))), "array<long>"
        )
        return col(name) + offsets[col("_range")]

    result = partitioned.df.withColumns(
        {name: add_partition_offset(name) for name in lengths}
    )
    return partitioned._replace(df=result.drop("_range", "_total"))


def with_offsets(
    df: DataFrame,
    lengths: Mapping[str, Column],
    order_by: Order,
    group_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add the exclusive prefix sum of each named length within each group, starting at 0."""
    return with_running_aggregate(
        df, "sum", lengths, order_by, group_by, keys_like
    ).fillna(0, list(lengths))


def with_running_aggregate(
    df: DataFrame,
    aggregate: str,
    values: Mapping[str, Column],
    order_by: Order,
    group_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add the "sum", "min" or "max" of each named value over the preceding rows in each group.

    The result is null for a group's first row. Ties in `order_by` are broken arbitrarily. See
    `skew.skew_lookup_join` for `keys_like`.
    """
    with_values = df.withColumns(dict(values))
    window_aggs = _preceding_window_aggregates(aggregate, values, order_by, group_by)
    splits = hot_key_splits(df if keys_like is None else keys_like, group_by)
    if splits is None:
        return with_values.withColumns(window_aggs)
    hot_groups = _running_aggregate_by_ranges(
        with_values.where(splits > 1), aggregate, list(values), order_by, group_by
    )
    return (
        with_values.where(splits == 1).withColumns(window_aggs).unionByName(hot_groups)
    )


def _preceding_window_aggregates(
    aggregate: str, value_cols: Iterable[str], order_by: Order, group_by: Sequence[str]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {name: _AGGREGATES[aggregate][0](name).over(window) for name in value_cols}


def _running_aggregate_by_ranges(
    df: DataFrame,
    aggregate: str,
    value_cols: list[str],
    order_by: Order,
    group_by: Sequence[str],
) -> DataFrame:
    agg_fn, merge_fn = _AGGREGATES[aggregate]
    range_keys = ["_range", *group_by]
    # Break ties by source partition ID so that even a run of duplicate rows can be split.
    partitioned = df.withColumn("_range", spark_partition_id())
    partitioned = partitioned.repartitionByRange(*group_by, *order_by, "_range")
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    totals = partitioned.groupBy(*range_keys).agg(
        *(agg_fn(name).alias(name) for name in value_cols)
    )
    prefix_aggs = totals.withColumns(
        _preceding_window_aggregates(aggregate, value_cols, ["_range"], group_by)
    )
    # Only a range's first group can start in an earlier range, leaving at most one row per range.
    prefix_aggs = prefix_aggs.dropna(how="all", subset=value_cols).select(
        struct("*").alias("_carry")
    )
    local_aggs = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    local_aggs = local_aggs.withColumns(
        _preceding_window_aggregates(aggregate, value_cols, order_by, range_keys)
    )
    join_condition = [col(key).eqNullSafe(col("_carry")[key]) for key in range_keys]
    return (
        local_aggs.join(broadcast(prefix_aggs), join_condition, "left")
        .withColumns(
            {name: merge_fn(col(name), col("_carry")[name]) for name in value_cols}
        )
        .drop("_range", "_carry")
    )
