"""Reliable checkpoints that also collect metrics, for choosing join strategies by actual size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from codelore.session import (
    changed_setting,
    get_folder_size,
    new_temp_path,
    resolve_hadoop_path,
    limit,
    get_shared_folder,
)

_FIELD_BYTES = 8
_MAX_FILES_TO_LIST = 1000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders created by `stage` within the innermost `passing_stages` block.
_temp_folders: ContextVar[list[str]] = ContextVar("passing_folders")


class Measured(NamedTuple):
    """A DataFrame with its row count, size in bytes and any additional aggregate metrics."""

    df: DataFrame
    rows: int
    size: int
    figures: dict[str, Any]

    @property
    def small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= limit(self.df.sparkSession, "broadcastBytes")

    def select(self, *columns: str) -> "Measured":
        """Select columns, keeping the measured size as an upper bound."""
        return self._replace(df=self.df.select(*columns))

    def where(self, condition: Column) -> "Measured":
        """Filter rows, keeping the measured row count and size as upper bounds."""
        return self._replace(df=self.df.where(condition))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, for large datasets or reads that benefit from column pruning.

    Spark cleans up the upstream shuffle files as soon as the write completes.
    """
    return stage_all([df])


def stage_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Stage one or more parts, writing each before fetching the next, and return their union."""
    folder = None
    for part in parts:
        if folder is None:
            folder = new_temp_path(part.sparkSession, "stage")
            _temp_folders.get([]).append(folder)
        with changed_setting(part.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            part.write.mode("append").parquet(folder)
    return part.sparkSession.read.schema(part.schema).parquet(folder)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the folders that `stage` created inside the `with` block.

    Yields a function that stages a DataFrame in the outer context, so its result outlives the block.
    """
    outer_context, folders = copy_context(), []
    token = _temp_folders.set(folders)
    try:
        yield partial(outer_context.run, stage)
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            fs, path = resolve_hadoop_path(spark, folder)
            fs.delete(path, True)


def portions(df: DataFrame, key: Sequence[str], count: int) -> Iterable[DataFrame]:
    """Hash-partition `df` by `key` into `count` DataFrames that can be read independently."""
    if count <= 1:
        return [df]
    folder = new_temp_path(df.sparkSession, "portions")
    partitioned = df.withColumn("portion", pmod(xxhash64(*key), count))
    partitioned.hint("rebalance", "portion").write.partitionBy("portion").parquet(
        folder
    )
    staged = df.sparkSession.read.schema(partitioned.schema).parquet(folder)
    return (
        staged.where(col("portion") == partition_id).drop("portion")
        for partition_id in range(count)
    )


def measure(df: DataFrame, **figures: Column) -> Measured:
    """Materialize `df`, and compute its size and the named aggregates in the same pass."""
    return _run_with_metrics(df, figures, materialize)


def measure_staged(df: DataFrame, **figures: Column) -> Measured:
    """Like `measure`, but write the rows to Parquet with `stage`."""
    return _run_with_metrics(df, figures, stage)


def gauge(df: DataFrame, **figures: Column) -> Measured:
    """Like `measure`, but without materializing `df`, for data that is cheap to re-read."""

    def write_noop(observed: DataFrame) -> DataFrame:
        observed.write.format("noop").mode("append").save()
        return df

    return _run_with_metrics(df, figures, write_noop)


def estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the on-disk size of the files and checkpoints `df` reads, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _leaf_bytes(df.sparkSession, leaves.apply(i)) for i in range(leaves.size())
    )


def row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of each row's `schema` columns."""
    return sum(
        (_bytes(col(field.name), field.dataType) for field in schema), lit(_FIELD_BYTES)
    )


def _leaf_bytes(spark: SparkSession, leaf) -> float:
    if leaf.nodeName() != "LogicalRDD" or not leaf.rdd().isCheckpointed():
        return leaf.stats().sizeInBytes()
    # A checkpoint inherits its plan's size estimate, which is multiplied by each join in a loop.
    if leaf.rdd().getNumPartitions() > _MAX_FILES_TO_LIST:
        return math.inf
    return get_folder_size(spark, leaf.rdd().getCheckpointFile().get())


def _run_with_metrics(
    df: DataFrame, figures: dict[str, Column], action: Callable[[DataFrame], DataFrame]
) -> Measured:
    observation = Observation()
    figures = {"_rows": F.count("*"), "_size": F.sum(row_bytes(df.schema)), **figures}
    result = action(
        df.observe(observation, *(expr.alias(name) for name, expr in figures.items()))
    )
    metrics = dict(observation.get)
    return Measured(result, metrics.pop("_rows"), metrics.pop("_size") or 0, metrics)


def _bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (_bytes(value[field.name], field.dataType) for field in kind), _FIELD_BYTES
        )
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = array_size(value) * (
            4 if isinstance(kind.elementType, FloatType) else 8
        )
    elif isinstance(kind, (ArrayType, MapType, VariantType)):
        payload_bytes = octet_length(to_json(value))
    else:
        return _FIELD_BYTES
    return coalesce(payload_bytes.cast("long"), lit(0)) + _FIELD_BYTES
