"""A Spark data source that lists and reads whole files on the executors.

Spark's built-in file sources list on the driver and silently skip empty files and names starting
with "_" or ".", which would shift document numbers. After `spark.dataSource.register(FolderSource)`,
`spark.read.format("codelore_folder").load(folder)` returns file_name, file_path (relative to the
folder, with a leading "/") and bytes. Options:

    pattern   glob pattern for the names of the folder's children; matches all by default
    document  path template for a child's file, with "{}" for its name; defaults to the child itself
    content   "true" adds a content column, which is null if the file no longer exists
    shares    the number of partitions

Directory listing is sequential, so every partition iterates over all names. The expensive calls,
metadata lookups and reads, are made only for the names that hash to that partition.
"""

import fnmatch
import os
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Workers hold several copies of each batch. Files over this limit are still read in full.
_BYTES_PER_BATCH = 2 << 20
_NAMES_PER_PAGE = 10_000
_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "file_path": pa.string(), "bytes": pa.int64()}
)


class FolderSource(DataSource):
    """Data source with one row for each child of a folder whose document file exists."""

    @classmethod
    def name(cls) -> str:
        return "codelore_folder"

    def schema(self) -> str:
        content_ddl = (
            ", content binary" if _FolderReader(self.options).with_content else ""
        )
        return f"file_name string, file_path string, bytes long{content_ddl}"

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options)


class _FolderReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.folder = options["path"]
        self.pattern = options.get("pattern", "*")
        self.document = options.get("document", "{}")
        self.with_content = options.get("content", "false").lower() == "true"
        self.shares = int(options.get("shares", 1))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(partition_id) for partition_id in range(self.shares)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_storage(self.folder)
        assigned_names = (
            name
            for name in _list_child_names(filesystem, base_path)
            if zlib.crc32(os.fsencode(name)) % self.shares == partition.value
            and fnmatch.fnmatchcase(name, self.pattern)
        )
        for names in batched(assigned_names, _NAMES_PER_PAGE):
            paths = ["/" + self.document.replace("{}", name) for name in names]
            file_infos = filesystem.get_file_info([base_path + path for path in paths])
            page = pa.record_batch(
                [names, paths, [info.size for info in file_infos]], _LISTING_SCHEMA
            )
            page = page.filter(pa.array([info.is_file for info in file_infos]))
            yield from (
                with_contents(page, filesystem, base_path)
                if self.with_content
                else [page]
            )


def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a path or Hadoop URI, and the folder's path within it."""
    folder = re.sub(r"^file:(//)?", "", folder).rstrip("/")
    if "://" not in folder:
        return fs.LocalFileSystem(), os.path.abspath(folder)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))


def with_contents(
    listing: pa.RecordBatch, filesystem: fs.FileSystem, base_path: str
) -> Iterator[pa.RecordBatch]:
    """Read each file_path under `base_path` into a `content` column, in size-limited batches."""
    contents, buffered_bytes = [], 0
    for files_read, path in enumerate(listing["file_path"].to_pylist(), 1):
        contents.append(_read_file(filesystem, base_path + path))
        buffered_bytes += len(contents[-1] or b"")
        if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(listing):
            batch = listing.slice(files_read - len(contents), len(contents))
            yield batch.append_column("content", pa.array(contents, pa.binary()))
            contents, buffered_bytes = [], 0


def _list_child_names(filesystem: fs.FileSystem, base_path: str) -> Iterator[str]:
    """Yield child names, lazily for local or mounted folders. Arrow lists other storage eagerly."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(base_path) as entries:
            yield from (entry.name for entry in entries)
    else:
        yield from (
            info.base_name
            for info in filesystem.get_file_info(fs.FileSelector(base_path))
        )


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None
