"""Joins and per-key deduplication that stay parallel when keys are heavily skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
These operators detect hot keys first, and fall back to the standard plan when there are none.
"""

import math
from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)

from codelore.operators.materialize import (
    Measured,
    gauge,
    estimate_input_bytes,
    measure,
)
from codelore.session import limit, get_shuffle_partitions

# A key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Keys are counted on a sample, in which a key at the hot-key threshold appears about this often.
_HOT_KEY_SAMPLE_COUNT = 200
_MIN_SPREAD_BYTES_PER_TASK = 96 << 10
_MAX_SPREAD_BYTES = 256 << 20
_MIN_BYTES_PER_TASK = 4 << 20
# Key filters push down at most this many ranges, built from _SPANS_PER_RANGE buckets per range.
_KEY_RANGES = 128
_SPANS_PER_RANGE = 64


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table across all cores before work that costs far more than the scan.

    Parquet splits only at row group boundaries and small shuffles are coalesced, so such a table
    may otherwise use a single core. Large tables are returned unchanged. `keys` (default: the
    first column) must be unique except for duplicate rows.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    num_partitions = min(num_cores, input_bytes // _MIN_SPREAD_BYTES_PER_TASK)
    if input_bytes > _MAX_SPREAD_BYTES or num_partitions <= max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions, *(keys or df.columns[:1]))


def choose_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or a lower one if `df` is too small for it.

    Intended for bucketing and streaming state, where AQE cannot coalesce partitions.
    """
    max_partitions = get_shuffle_partitions(df.sparkSession)
    partitions_by_size = estimate_input_bytes(df) / _MIN_BYTES_PER_TASK
    if partitions_by_size >= max_partitions:
        return max_partitions
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(math.ceil(partitions_by_size), len(df.inputFiles()), num_cores),
        max_partitions,
    )


def hot_key_splits(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of splits for each row's key, or None if `df` has no hot keys.

    This only affects the query plan, never the result, so estimated counts are sufficient.
    """
    spark = df.sparkSession
    if estimate_input_bytes(df) < limit(spark, "skewCheckBytes"):
        return None
    threshold = limit(spark, "hotKeyRows")
    fraction = _HOT_KEY_SAMPLE_COUNT / max(threshold, _HOT_KEY_SAMPLE_COUNT)
    key_hash = _hash_keys(keys)
    counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    hot_counts = (
        counts.where(col("count") > fraction * threshold)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_counts:
        return None
    splits = [
        min(math.ceil(count / (fraction * threshold)), get_shuffle_partitions(spark))
        for _, count in hot_counts
    ]
    hot_keys = [key for key, _ in hot_counts]
    splits_by_key = map_from_arrays(lit(hot_keys).cast("array<long>"), lit(splits))
    return when(key_hash.isin(hot_keys), splits_by_key[key_hash]).otherwise(1)


def skew_lookup_join(
    df: DataFrame | Measured,
    lookup: DataFrame | Measured,
    join_keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be arbitrarily skewed, to a `lookup` table with few rows per key.

    A side measured as small is broadcast. Otherwise, hot-key rows are salted by their content and
    partition ID, which are stable across task retries, and the matching `lookup` rows are
    replicated for every salt. `how` is "inner" or a left join type. If `df` is expensive to
    compute, pass a cheaper table with the same hot keys as `keys_like`.
    """
    broadcast_left = isinstance(df, Measured) and df.small and how == "inner"
    broadcast_right = isinstance(lookup, Measured) and lookup.small
    df, lookup = (
        side.df if isinstance(side, Measured) else side for side in (df, lookup)
    )
    if broadcast_right:
        return df.join(broadcast(lookup), list(join_keys), how)
    if broadcast_left:
        return broadcast(df).join(lookup, list(join_keys))
    splits = hot_key_splits(df if keys_like is None else keys_like, join_keys)
    if splits is None:
        return df.join(lookup, list(join_keys), how)
    salted = _repartition_by_salt(df, join_keys, _row_salt(df, splits))
    replicated = _repartition_by_salt(lookup, join_keys, explode(_all_salts(splits)))
    return salted.join(replicated, [*join_keys, "_task"], how).drop("_task")


def join_many_to_many(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join two materialized tables that may both have any number of rows per key.

    A key is hot based on its join output size, even if it has few input rows. The side with more
    rows for the key is salted across several tasks, and the other side is replicated to each.
    """
    spark = left.sparkSession
    n_left = col("_n_left")
    n_right = col("_n_right")
    tagged_keys = left.select(*join_keys, lit(True).alias("_is_left"))
    tagged_keys = tagged_keys.union(right.select(*join_keys, lit(False)))
    counts = tagged_keys.groupBy(*join_keys).agg(
        count_if("_is_left").alias("_n_left"),
        count_if(~col("_is_left")).alias("_n_right"),
    )
    join_cost = n_left.cast("double") * n_right + n_left + n_right
    max_splits = least(greatest(n_left, n_right), lit(get_shuffle_partitions(spark)))
    num_splits = least(ceil(join_cost / limit(spark, "hotKeyRows")), max_splits).cast(
        "int"
    )
    salting_cols = num_splits.alias("_pieces"), (n_left >= n_right).alias("_deals_left")
    hot_keys = measure(counts.where(num_splits > 1).select(*join_keys, *salting_cols))
    if not hot_keys.rows:
        return left.join(right, list(join_keys))

    def salt_or_replicate(side: DataFrame, is_larger_side: Column) -> DataFrame:
        splits = coalesce("_pieces", lit(1))
        salts = when(is_larger_side, array(_row_salt(side, splits))).otherwise(
            _all_salts(splits)
        )
        salted = skew_lookup_join(side, hot_keys, join_keys, "left").withColumn(
            "_salts", salts
        )
        return _repartition_by_salt(salted, join_keys, explode("_salts")).select(
            *side.columns, "_task"
        )

    left = salt_or_replicate(left, col("_deals_left"))
    right = salt_or_replicate(right, ~col("_deals_left"))
    return left.join(right, [*join_keys, "_task"]).drop("_task")


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a large table with `keys_df`.

    If the first key column is an integer or timestamp, range predicates covering its values are
    pushed down to the scan. A lookup then reads only pages near its keys, even with a few outliers.
    """
    key_col, dtype = keys_df.dtypes[0]
    is_ordinal = dtype in ("int", "bigint", "timestamp")
    key_value = unix_micros(key_col) if dtype == "timestamp" else col(key_col)
    bound_aggs = (
        {"low": F.min(key_value), "high": F.max(key_value)} if is_ordinal else {}
    )
    measured = gauge(keys_df, **bound_aggs)
    keys = measured if measured.small else measure(keys_df.distinct())
    low = measured.figures.get("low")
    high = measured.figures.get("high")

    @cache
    def build_range_predicate(max_ranges: int) -> Column:
        ranges = [(low, high)]
        if max_ranges > 1 and low < high:
            num_buckets = max_ranges * _SPANS_PER_RANGE
            bucket = floor(
                (key_value - float(low)) / (float(high - low + 1) / num_buckets)
            )
            bucket_bounds = (
                keys_df.dropna(subset=key_col)
                .groupBy(bucket)
                .agg(*bound_aggs.values())
                .collect()
            )
            ranges = _merge_spans(sorted(row[1:] for row in bucket_bounds), max_ranges)
        literal = "timestamp_micros({})" if dtype == "timestamp" else "{}"
        template = f"`{key_col}` BETWEEN {literal} AND {literal}"
        return expr(" OR ".join(template.format(*bounds) for bounds in ranges))

    def filter_by_keys(df: DataFrame) -> DataFrame:
        if low is not None:
            is_small = estimate_input_bytes(df) < limit(
                df.sparkSession, "skewCheckBytes"
            )
            df = df.where(build_range_predicate(1 if is_small else _KEY_RANGES))
        return skew_lookup_join(df, keys, keys_df.columns, "left_semi")

    return filter_by_keys


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values (nulls lowest).

    Spark plans this as a group limit before the shuffle, so each task sends one row per key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    )
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def _merge_spans(
    spans: list[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted spans into at most `max_ranges` ranges, splitting at the largest gaps."""
    gap_order = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    boundaries = [0, *sorted(gap_order[: max_ranges - 1]), len(spans)]
    return [(spans[start][0], spans[end - 1][1]) for start, end in pairwise(boundaries)]


def _row_salt(df: DataFrame, splits: Column) -> Column:
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return pmod(F.hash(spark_partition_id(), *hashable_cols), splits)


def _all_salts(splits: Column) -> Column:
    return sequence(lit(0), splits - 1)


def _repartition_by_salt(df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
    """Assign a key's salts to consecutive partitions; hashing them could cause collisions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = (
        pmod(_hash_keys(keys), num_partitions) + col("_task")
    ) % num_partitions
    salted = df.withColumn("_task", salt).withColumn("_task", partition_id.cast("int"))
    return salted.repartitionById(num_partitions, "_task")


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the keys as strings so that the result does not depend on numeric type width."""
    return xxhash64(*(col(key).cast("string") for key in keys))
