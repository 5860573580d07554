"""Whole-file document readers. The driver never accesses the source directories."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, try_validate_utf8, when

from codelore.operators.materialize import measure
from codelore.sources.folder_source import FolderSource, open_storage, with_contents

_BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10
# Cap the number of listing partitions, because each one iterates over all file names.
_MAX_SHARES = 64


def list_sources(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """List each subdirectory NAME of `root` that contains the document NAME/tables/NAME + `suffix`.

    Returns file_name, file_path (relative to `root`, with a leading "/") and bytes.
    """
    return _scan_folder(spark, root, document=f"{{}}/tables/{{}}{suffix}")


def read_documents(manifest: DataFrame, root: str) -> DataFrame:
    """Read each file in `manifest` from under `root` as complete, unmodified UTF-8 text.

    Returns the manifest's file_name and file_path, plus file_text and error ("missing", "bad_utf8"
    or null). The partition count is based on the manifest's `bytes` column. If that column is
    absent, file sizes are looked up first.
    """

    @arrow_udf("long")
    def get_file_sizes(paths: pa.Array) -> pa.Array:
        fs, base_path = open_storage(root)
        file_infos = fs.get_file_info([base_path + path for path in paths.to_pylist()])
        return pa.array([info.size or 0 for info in file_infos], pa.int64())

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_storage(root)
        for batch in batches:
            yield from with_contents(batch, fs, base_path)

    file_size = (
        col("bytes") if "bytes" in manifest.columns else get_file_sizes("file_path")
    )
    sized_manifest = manifest.select("file_name", "file_path", file_size.alias("bytes"))
    sized_manifest = measure(
        sized_manifest, work=F.sum(col("bytes") + _FILE_OPEN_COST_BYTES)
    )
    parallelism = manifest.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil((sized_manifest.figures["work"] or 0) / _BYTES_PER_TASK), parallelism
    )
    files = sized_manifest.df.drop("bytes").repartition(num_partitions, "file_path")
    return _decode_files(
        files.mapInArrow(
            read_contents, "file_name string, file_path string, content binary"
        )
    )


def read_text_folder(
    spark: SparkSession, folder: str, pattern: str = "*.txt"
) -> DataFrame:
    """Read files matching `pattern` in a flat directory, with the same output as `read_documents`.

    The listing tasks also read the files, unless the cluster has more cores than listing tasks.
    """
    if spark.sparkContext.defaultParallelism > _MAX_SHARES:
        return read_documents(_scan_folder(spark, folder, pattern=pattern), folder)
    return _decode_files(_scan_folder(spark, folder, pattern=pattern, content="true"))


def _scan_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    spark.dataSource.register(FolderSource)
    num_partitions = min(spark.sparkContext.defaultParallelism, _MAX_SHARES)
    return spark.read.load(
        folder, FolderSource.name(), shares=num_partitions, **options
    )


def _decode_files(files: DataFrame) -> DataFrame:
    error = when(isnull("content"), "missing").when(isnull("file_text"), "bad_utf8")
    decoded_df = files.withColumn(
        "file_text", try_validate_utf8(col("content").cast("string"))
    )
    return decoded_df.select(
        "file_name", "file_path", "file_text", error.alias("error")
    )
