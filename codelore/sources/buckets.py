"""Parquet datasets bucketed and sorted by a join key, so joins on that key do not shuffle them.

Spark reads bucketing metadata only from the catalog. This module registers external tables for the
duration of a single call, so dropping them never deletes data files.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, spark_partition_id

from codelore.session import (
    changed_setting,
    new_temp_path,
    resolve_hadoop_path,
    get_shuffle_partitions,
)

# Staging keys (`shelf`) are hashed into buckets, so using several per task reduces bucket skew.
_STAGING_BUCKETS_PER_TASK = 4


def write_buckets(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write bucketed Parquet to a new directory, with one file per task and non-empty bucket.

    To avoid small files, `df` should already be partitioned as by `repartition(num_buckets, key)`.
    """
    with _temp_table_name(df.sparkSession, folder) as (table, location):
        writer = df.write.format("parquet").bucketBy(num_buckets, key).sortBy(key)
        writer.option("path", location).saveAsTable(table)


def read_buckets(
    spark: SparkSession, folder: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a dataset written by `write_buckets` with the same key and bucket count."""
    with _temp_table_name(spark, folder) as (table, location):
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet"
            f" CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS"
            f" LOCATION '{escaped_location}'"
        )
        return spark.table(table)


def stage_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Stage `df` in the shared directory without a shuffle and return it with a `shelf` column.

    `shelf` is the bucket key, derived from the partition ID and a hash of `key`. Under
    `allow_partial_key_bucket_joins`, a derived table that retains the column can be joined back
    without shuffling the staged rows.
    """
    spark = df.sparkSession
    salt = pmod(F.hash(key), _STAGING_BUCKETS_PER_TASK)
    keyed_df = df.withColumn(
        "shelf", spark_partition_id() * _STAGING_BUCKETS_PER_TASK + salt
    )
    staging_path = new_temp_path(spark, "shelves")
    num_buckets = get_shuffle_partitions(spark)
    write_buckets(keyed_df, staging_path, "shelf", num_buckets)
    return read_buckets(
        spark, staging_path, keyed_df.schema.toNullable().toDDL(), "shelf", num_buckets
    )


def allow_partial_key_bucket_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow joins in a `with` block to use bucketing on a subset of their join keys."""
    return changed_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


def use_bucket_sort_order(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow sort-merge joins in a `with` block to skip re-sorting single-file buckets."""
    return changed_setting(
        spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true"
    )


@contextmanager
def _temp_table_name(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the fully qualified URI of `folder`; drop the table on exit."""
    fs, path = resolve_hadoop_path(spark, folder)
    table = f"codelore_buckets_{uuid.uuid4().hex}"
    try:
        yield table, fs.makeQualified(path).toString()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
