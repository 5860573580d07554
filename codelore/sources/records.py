"""A versioned log of small JSON records on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class RecordLog:
    """A folder of records named 1.json, 2.json and so on. The highest version is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path_type(folder)
        self._storage = self._folder.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def newest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its record, or (0, None) if the log is empty."""
        # Versions are contiguous, so exponential search finds the latest without a folder listing.
        version, step = 0, 1
        while step:
            if self._storage.exists(self._path(f"{version + step}.json")):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version, self.read(version)

    def read(self, version: int) -> dict[str, Any] | None:
        """Return the record at `version`, or None for version 0."""
        if not version:
            return None
        stream = self._storage.open(self._path(f"{version}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, version: int, record: dict[str, Any]) -> None:
        """Write a record atomically. Raise FileExistsError if the version already exists."""
        temp_path = self._path(f"draft-{uuid.uuid4().hex}")
        target_path = self._path(f"{version}.json")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._storage.exists(target_path) or not self._storage.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has already published {target_path.toString()}"
            )

    def _path(self, name: str):
        return self._path_type(self._folder, name)
