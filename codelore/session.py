"""Spark session setup, tuning configuration and shared working directory helpers."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Each limit can be overridden with the Spark config "spark.codelore.<name>".
LIMITS = {
    # Maximum measured size, in bytes, of a DataFrame that can be broadcast.
    "broadcastBytes": 64 << 20,
    # A key with more rows than this is split across multiple tasks.
    "hotKeyRows": 100_000,
    # Hot key detection is skipped for inputs smaller than this.
    "skewCheckBytes": 4 << 20,
    # Bytes of vectors from one side of a search that a task holds in memory at once.
    "tileBytes": 64 << 20,
    # Maximum bytes of cell centroids or embedder weights that a task holds in memory at once.
    "centreBytes": 256 << 20,
    # Number of rows sent to a model between checkpoints of its results.
    "modelRowsPerSave": 1_000_000,
}

_BATCH_BYTES = 8 << 20


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session with the library defaults, or reuse the active one, and apply `settings`."""
    defaults = {
        "spark.app.name": "codelore",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # One sync has more distinct stages than the default cache holds, and streams rerun them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.config(
        map={} if SparkSession.getActiveSession() else defaults
    )
    return builder.config(map=dict(settings or {})).getOrCreate()


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a limit, falling back to its default in `LIMITS`."""
    return int(spark.conf.get(f"spark.codelore.{name}", str(LIMITS[name])))


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a Spark config for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    A worker holds several copies of each batch. A row larger than the limit is still sent intact.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    return changed_setting(
        spark, config_key, spark.conf.get(config_key, None) or _BATCH_BYTES
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured for `DataFrame.checkpoint`.

    The path comes from `spark.checkpoint.dir`. Only a local session may omit that config, in which
    case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="codelore-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location on any storage Spark can access."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()
