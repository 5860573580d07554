"""Read folders as streams and process their micro-batches."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from codelore.schemas import TABLE_SCHEMAS, to_ddl
from codelore.session import changed_setting, new_temp_path, get_shuffle_partitions
from codelore.sources.stored_table import StoredTable
from codelore.sources.tables import read_validated_parquet

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ROCKSDB_PROVIDER = 64


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using the schema of table `name`."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession, path: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay the table `name` at `path` as a stream of several batches, for a backfill.

    File streams consume whole files, so a table with too few files is repartitioned first.
    """
    df = read_validated_parquet(spark, path, name)
    num_files = len(df.inputFiles())
    if num_files <= num_batches:
        num_files = num_batches * math.ceil(
            max(df.rdd.getNumPartitions(), 1) / num_batches
        )
        path = new_temp_path(spark, f"replay-{name}")
        df.repartition(num_files).write.parquet(path)
    return read_stream(spark, path, name, math.ceil(num_files / num_batches))


def replay_in_order(
    spark: SparkSession,
    path: str,
    name: str,
    arrival_time: Column,
    num_batches: int = 3,
) -> Iterator[DataFrame]:
    """Replay a stored table in batches ordered by `arrival_time`.

    The same stream is yielded after each batch is written; run the job on it before advancing.
    """
    df = read_validated_parquet(spark, path, name)
    folder = new_temp_path(spark, f"replay-{name}")
    arrival_micros = unix_micros(arrival_time)
    quantiles = [n / num_batches for n in range(num_batches + 1)]
    bounds = df.agg(percentile_approx(arrival_micros, quantiles)).first()[0] or []
    for lower, upper in pairwise([-math.inf, *bounds[1:-1], math.inf]):
        df.where((arrival_micros > lower) & (arrival_micros <= upper)).write.mode(
            "append"
        ).parquet(folder)
        yield read_stream(spark, folder, name)


def run_batches(
    stream: DataFrame, checkpoint: str, merge_batch: Callable[[DataFrame], object]
) -> None:
    """Call `merge_batch` on each unprocessed batch of `stream`, blocking until all are done.

    For a streaming aggregation, each batch contains only the updated groups.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_batch(batch_df)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer.outputMode("update").trigger(availableNow=True).start().awaitTermination()


def materialize_stream(
    stream: DataFrame,
    merge_batch: Callable[[DataFrame], object],
    location: str,
    checkpoint: str,
) -> DataFrame:
    """Write each batch to the table at `location` using `merge_batch`, and return the table."""
    spark = stream.sparkSession
    run_batches(stream, checkpoint, merge_batch)
    if not StoredTable(spark, location).exists:
        merge_batch(spark.createDataFrame([], stream.schema).limit(0))
    return StoredTable(spark, location).read()


def upsert_aggregates(
    aggregates: DataFrame,
    key: str,
    settings: dict[str, int],
    location: str,
    checkpoint: str,
    after_batch: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Upsert the results of a streaming aggregation by `key`, and return the stored table.

    State is kept in RocksDB on the executors' disks with changelog checkpointing, so a batch's cost
    depends on its size rather than the full history. Batches write totals instead of deltas, which
    makes replays idempotent. The `settings` used to build the state must not change between runs.
    `after_batch` is called with the full table after each batch.
    """
    spark = aggregates.sparkSession
    target_table = StoredTable(spark, location)
    if target_table.exists and target_table.properties != settings:
        raise ValueError(
            f"{location} was kept with the settings {target_table.properties}"
        )

    def merge_batch(batch_df: DataFrame) -> None:
        # AQE is disabled in a stateful stream's session, so it won't coalesce small partitions.
        table = StoredTable(spark, location, [key])
        num_files = math.ceil(get_shuffle_partitions(spark) / _ROCKSDB_PROVIDER)
        table.upsert(batch_df.repartition(num_files, key), **settings)
        if after_batch:
            after_batch(table.read())

    with (
        changed_setting(spark, f"{_STATE_STORE}.providerClass", _ROCKSDB),
        changed_setting(
            spark, f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true"
        ),
    ):
        return materialize_stream(aggregates, merge_batch, location, checkpoint)


def upsert_summaries(
    events: DataFrame,
    group_cols: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    location: str,
    checkpoint: str,
) -> DataFrame:
    """Upsert one summary per group of deduplicated events, and return the stored table.

    Each batch is appended to an events table, duplicates included, and the affected groups are
    recomputed. This suits small groups; aggregate large ones incrementally with
    `record_and_get_pending_events`.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        summaries_table = StoredTable(batch_df.sparkSession, location, group_cols)
        events_table = StoredTable(
            batch_df.sparkSession,
            f"{summaries_table.location}/events",
            order=group_cols,
        )
        events_table.append(batch_df)
        affected_df = (
            events_table.rows_for(batch_df.select(*group_cols))
            if summaries_table.exists
            else events_table.read()
        )
        summaries_table.upsert(summarize(affected_df.distinct()))

    return materialize_stream(events, merge_batch, location, checkpoint)


def record_and_get_pending_events(
    batch_df: DataFrame, key: str, totals_table: StoredTable
) -> tuple[DataFrame, dict]:
    """Record a batch's new events; return those not yet in `totals_table`, and a high-water mark.

    Commit the high-water mark as properties of `totals_table` in the same write that adds the
    events. Each event is then counted exactly once, regardless of where a run fails.
    """
    events_table = StoredTable(
        batch_df.sparkSession, f"{totals_table.location}/events", [key]
    )
    events_table.append(
        events_table.absent(batch_df).withColumn("load", lit(events_table.version + 1))
    )
    pending_df = events_table.read().where(
        col("load") > totals_table.properties.get("last_load", 0)
    )
    return pending_df.drop("load"), {"last_load": events_table.version}
