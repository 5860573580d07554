"""Test helpers that collect Spark I/O and shuffle metrics from an event log and measure released memory."""

import json
import re
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Maps each metric to its (group, name) path in the task metrics.
_METRIC_PATHS = {
    "inputRecords": ("Input Metrics", "Records Read"),
    "outputRecords": ("Output Metrics", "Records Written"),
    "shuffleWriteBytes": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
    "shuffleWriteRecords": ("Shuffle Write Metrics", "Shuffle Records Written"),
}


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the `_METRIC_PATHS` totals for the block's tasks.

    It also holds "mostShuffledToATask", the maximum shuffle records read by a single task, and
    "mostRowsFromAStep", the maximum output rows of a single plan operator, summed over its tasks.
    """
    metrics, rows_by_operator = Counter(), Counter()
    with _capture_spark_events(spark) as events:
        yield metrics
    for task in (event["Task Metrics"] for event in events if "Task Metrics" in event):
        metrics.update(
            {key: task[group][name] for key, (group, name) in _METRIC_PATHS.items()}
        )
        shuffle_records_read = task["Shuffle Read Metrics"]["Total Records Read"]
        metrics["mostShuffledToATask"] = max(
            metrics["mostShuffledToATask"], shuffle_records_read
        )
    for event in (event for event in events if "Task Metrics" in event):
        for accumulable in event["Task Info"]["Accumulables"]:
            if accumulable.get("Name") == "number of output rows":
                rows_by_operator[accumulable["ID"]] += int(accumulable["Update"])
    metrics["mostRowsFromAStep"] = max(rows_by_operator.values(), default=0)


def measure_released_memory_fraction(func: Callable[[], object]) -> float:
    """Fragment the heap and return the fraction of freed memory that `func` releases to the OS."""

    def get_resident_bytes() -> int:
        return 1024 * int(
            re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
        )

    n_blocks, block_size = 2000, 50_000
    blocks = [b"x" * block_size for _ in range(n_blocks)]
    blocks = blocks[::-50]
    rss_before = get_resident_bytes()
    func()
    return (rss_before - get_resident_bytes()) / ((n_blocks - len(blocks)) * block_size)


@contextmanager
def _capture_spark_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture Spark events for this block only; a whole session's plans would take gigabytes."""
    jvm = spark.sparkContext._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        hadoop_conf = sc.hadoopConfiguration()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, hadoop_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield events
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
