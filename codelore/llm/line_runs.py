"""An index from line hashes to documents, stored as the levelled sorted runs of an LSM tree.

A run is a directory of (line, doc_id, common) entries, bucketed and sorted by the hash `line`. A
line has one entry per document until it appears in `min_docs` documents. It is then marked `common`
and only the entry with the largest doc_id is kept, so no line becomes a hot key.

Each new batch is shuffled once into the same buckets and sort-merge anti-joined against every run,
without shuffling or sorting the runs. The remaining entries form a level-0 run. Every few batches,
these runs are compacted into deeper levels, which hold one run each and grow tenfold (O'Neil et
al., Acta Informatica 1996). A batch is therefore joined with a logarithmic number of runs.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
)

from codelore.session import get_shuffle_partitions
from codelore.sources.buckets import read_buckets, use_bucket_sort_order, write_buckets
from codelore.sources.records import RecordLog

_ENTRY_SCHEMA = "line binary, doc_id long, common boolean"
# Number of level-0 runs that triggers compaction.
_FRESH_RUNS = 3
_FIRST_LEVEL_ENTRIES_PER_BUCKET = 250_000
_LEVEL_GROWTH = 10
_TASKS_PER_POOL = 16


@dataclass(frozen=True)
class LineDedupConfig:
    """The minimum key length (in code points) and document count for a line to be common."""

    min_chars: int = 40
    min_docs: int = 5


class SortedRun(NamedTuple):
    """The directory name, level and entry count of a sorted run."""

    name: str
    level: int
    entries: int


class LineRunStore:
    """A single-writer store of sorted runs at `location`, which need not exist yet.

    A small manifest lists the active runs, so an interrupted job leaves the previous state intact.
    `buckets` defaults to the session's shuffle partition count and is fixed by the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rule: LineDedupConfig = LineDedupConfig(),
        buckets: int = 0,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.rule = rule
        self._log = RecordLog(spark, f"{self.location}/states")
        self._version, state = self._log.newest()
        if state and state["rule"] != asdict(rule):
            raise ValueError(f"the runs at {location} follow the rule {state['rule']}")
        self.buckets = (
            state["buckets"] if state else buckets or get_shuffle_partitions(spark)
        )
        self.runs = [SortedRun(*run) for run in state["runs"]] if state else []

    def add(self, occurrences: DataFrame) -> None:
        """Record a batch of (line, doc_id). Batches may overlap, repeat or arrive out of order."""
        run = self._write(self.unrecorded(occurrences), level=0)
        if run.entries:
            self._publish([run, *self.runs])
        if sum(run.level == 0 for run in self.runs) >= _FRESH_RUNS:
            self._compact()

    def unrecorded(self, occurrences: DataFrame) -> DataFrame:
        """Return the batch entries not already covered by an existing run."""
        # The rank limit is a constant, so each task keeps only a line's top doc_ids before the
        # shuffle. Small pools of tasks apply the limit again before the final shuffle by line.
        pool = floor(spark_partition_id() / _TASKS_PER_POOL).alias("pool")
        rank = dense_rank().over(
            Window.partitionBy("line", "pool").orderBy(desc("doc_id"))
        )
        top_docs = occurrences.select("line", "doc_id", pool).withColumn("place", rank)
        top_docs = top_docs.where(col("place") <= self.rule.min_docs).distinct()
        bucketed = (
            top_docs.select("line", "doc_id")
            .repartition(self.buckets, "line")
            .distinct()
        )
        new_entries = self._condensed(bucketed.withColumn("common", lit(False)))
        for run in self.runs:
            known = self._read(run).toDF("known_line", "known_id", "known_common")
            is_duplicate = (col("doc_id") == col("known_id")) & ~col("common")
            is_superseded = col("known_common") & (col("doc_id") <= col("known_id"))
            is_known = (col("line") == col("known_line")) & (
                is_duplicate | is_superseded
            )
            new_entries = new_entries.join(known.hint("merge"), is_known, "left_anti")
        return new_entries

    def common_lines(self) -> DataFrame:
        """Return each common `line` with its `keeper`, the largest doc_id that contains it."""
        common = self._merged(self.runs).where("common")
        return common.select("line", col("doc_id").alias("keeper"))

    def _compact(self) -> None:
        """Merge the upper levels into the first level with enough capacity."""
        capacity = _FIRST_LEVEL_ENTRIES_PER_BUCKET * self.buckets
        for level in count(1):
            upper_runs = [run for run in self.runs if run.level <= level]
            if sum(run.entries for run in upper_runs) <= capacity:
                break
            capacity *= _LEVEL_GROWTH
        deeper_runs = [run for run in self.runs if run.level > level]
        self._publish([self._write(self._merged(upper_runs), level), *deeper_runs])

    def _merged(self, runs: Sequence[SortedRun]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
        # Spark unions matching buckets without a shuffle. On bare columnar scans, Spark 4.1 reports
        # that partitioning without preserving it, so add a filter to each scan as a workaround.
        scans = (self._read(run).where(isnotnull("line")) for run in runs)
        return self._condensed(reduce(DataFrame.union, scans))

    def _condensed(self, entries: DataFrame) -> DataFrame:
        """Reduce each common line to one entry.

        Entry counts serve as document counts because the anti-join prevents duplicates across runs.
        """
        line_window = Window.partitionBy("line").orderBy(desc("doc_id"))
        full_window = line_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_common = F.max("common").over(full_window) | (
            F.count("*").over(full_window) >= self.rule.min_docs
        )
        rank = row_number().over(line_window)
        ranked = entries.select(
            "line", "doc_id", is_common.alias("common"), rank.alias("place")
        )
        return ranked.where(~col("common") | (col("place") == 1)).drop("place")

    def _read(self, run: SortedRun) -> DataFrame:
        return read_buckets(
            self.spark,
            f"{self.location}/{run.name}",
            _ENTRY_SCHEMA,
            "line",
            self.buckets,
        )

    def _write(self, entries: DataFrame, level: int) -> SortedRun:
        name = f"run-{uuid.uuid4().hex}"
        observation = Observation()
        observed = entries.observe(observation, F.count("*").alias("entries"))
        with use_bucket_sort_order(self.spark):
            write_buckets(observed, f"{self.location}/{name}", "line", self.buckets)
        return SortedRun(name, level, observation.get["entries"])

    def _publish(self, runs: list[SortedRun]) -> None:
        state = {"rule": asdict(self.rule), "buckets": self.buckets, "runs": runs}
        self._log.write(self._version + 1, state)
        self._version, self.runs = self._version + 1, runs
