"""Keyed Parquet tables with atomic commits.

Spark has no built-in MERGE for Parquet. Each write goes to a new folder and then commits a
manifest listing the table's folders, so readers see only committed snapshots. An upsert writes
only the changed rows, as a patch. Each table supports one writer at a time. Files are never
deleted.

Files use small pages, and compacted folders are sorted. Lookups can then use Parquet statistics
to read only the pages near their keys, regardless of how long the table's history is.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, isnull, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from codelore.operators.materialize import row_bytes
from codelore.operators.skew import build_key_filter, keep_latest_per_key
from codelore.session import limit
from codelore.sources.records import RecordLog

_MAX_PATCHES = 8
_MAX_PARTS = 32
# Full compaction runs only once the ratio of patch rows to base rows exceeds this threshold.
_MAX_PATCH_SHARE = 0.1
_PAGE_ROWS = 256

Folder = dict[str, Any]


class StoredTable:
    """The latest committed snapshot of the table at `location`, with one row per `key`.

    Files are sorted by the `order` columns, if any. Otherwise they are sorted by key, and only
    during compaction. With `ranged`, each write is also range-partitioned by `order`, so that a
    lookup hits just one of its files. Range partitioning scans the input twice.

    If `version` is given, reads and writes start from that snapshot. Several tables can thus be
    updated atomically if the last one written records the versions of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        version: int | None = None,
        ranged: bool = False,
    ):
        self.spark, self._ranged = spark, ranged
        self.location = location.rstrip("/")
        self._log = RecordLog(spark, f"{self.location}/states")
        self._newest, state = self._log.newest()
        self.version = self._newest if version is None else version
        state = state if self.version == self._newest else self._log.read(self.version)
        self._state = state or {"key": [], "parts": [], "patches": [], "properties": {}}
        self.key = list(key) or self._state["key"]
        self._order = list(order) or self._state.get("order", [])

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.version > 0

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties committed alongside the data."""
        return self._state["properties"]

    @property
    def stored_rows(self) -> int:
        """The physical row count, including rows superseded by patches."""
        return _total(self._state["parts"] + self._state["patches"], "rows")

    @property
    def folders(self) -> list[str]:
        """The active data folders. Others can be vacuumed once no reader is using them."""
        return self._paths(self._state["parts"] + self._state["patches"])

    def read(self) -> DataFrame:
        """Return the table's rows."""
        return self._standing(lambda df: df)

    def rows_for(self, wanted: DataFrame) -> DataFrame:
        """Return rows matching a row of `wanted` on all of its columns; see `build_key_filter`."""
        return self._standing(
            build_key_filter(wanted), set(wanted.columns) <= set(self.key)
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` by key and return the rows whose keys are not in the table."""
        deduplicated_df = df.dropDuplicates(self.key)
        if not self.exists:
            return deduplicated_df
        existing_keys_df = self.rows_for(df.select(*self.key)).select(*self.key)
        return deduplicated_df.join(existing_keys_df, self.key, "left_anti")

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **properties
    ) -> DataFrame:
        """Overwrite the table with `df` and `properties`, and return the stored rows.

        `partition_by` creates one subfolder per value. Partitioned tables support only overwrites.
        """
        new_parts = self._write(df, partition_by)
        self._commit(
            schema=df.schema.jsonValue(),
            parts=new_parts,
            patches=[],
            properties=properties,
        )
        return self.read()

    def append(self, df: DataFrame, **properties) -> None:
        """Append rows, whose keys must be new to the table. A table without a key accepts any rows.

        If `df` is empty, an existing table is left unchanged, including its properties.
        """
        if not self.exists or self._state["patches"]:
            self.upsert(df, **properties)
            return
        new_parts = self._write(self._conform(df))
        if not new_parts:
            return
        parts = self._state["parts"] + new_parts
        if len(parts) > _MAX_PARTS:
            parts.sort(key=lambda part: -part["rows"])
            small_parts_df = self._scan(parts[_MAX_PARTS // 2 :])
            parts[_MAX_PARTS // 2 :] = self._write(self._in_order(small_parts_df))
        self._commit(parts=parts, properties={**self.properties, **properties})

    def upsert(
        self, df: DataFrame, remove: DataFrame | None = None, **properties
    ) -> None:
        """Upsert `df` by key, and delete the keys in `remove` that are not also in `df`."""
        if not self.exists:
            self.replace(df, **properties)
            return
        patch_df = self._conform(df)
        if remove is not None:
            tombstones_df = remove.select(*self.key, lit(True).alias("_removed"))
            changes_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
            changes_df = changes_df.withColumn("_stays", isnull("_removed"))
            patch_df = keep_latest_per_key(changes_df, self.key, ["_stays"]).drop(
                "_stays"
            )
        patches = self._state["patches"] + self._write(patch_df)
        self._commit(patches=patches, properties={**self.properties, **properties})
        patch_ratio = _total(patches, "rows") / max(
            _total(self._state["parts"], "rows"), 1
        )
        too_many_patches = len(patches) > _MAX_PATCHES
        if patch_ratio > _MAX_PATCH_SHARE and (
            too_many_patches or not self._patch_keys_are_small()
        ):
            self.compact()
        elif too_many_patches:
            merged_df = keep_latest_per_key(
                self._scan_patches(), self.key, ["_patch"]
            ).drop("_patch")
            self._commit(patches=self._write(self._in_order(merged_df)))

    def annotate(self, **properties) -> None:
        """Update table properties without changing the data."""
        self._commit(properties={**self.properties, **properties})

    def compact(self) -> None:
        """Rewrite the table with all patches applied, so that later reads are plain scans."""
        self.replace(self._in_order(self.read()), **self.properties)

    def _in_order(self, df: DataFrame) -> DataFrame:
        sort_columns = self._order or self.key
        return df.orderBy(*sort_columns) if sort_columns else df

    def _standing(
        self, keep: Callable[[DataFrame], DataFrame], by_key: bool = True
    ) -> DataFrame:
        """Merge base rows and patches on read, applying the `keep` filter as early as possible.

        Unless the filter uses only key columns (`by_key`), it can be applied to the patches only
        after resolving which rows they supersede.
        """
        df = keep(self._scan(self._state["parts"]))
        patches_df = self._scan_patches()
        if patches_df is not None:
            patches_df = keep(patches_df) if by_key else patches_df
            keys_df = patches_df.select(*self.key)
            keys_df = broadcast(keys_df) if self._patch_keys_are_small() else keys_df
            if len(self._state["patches"]) > 1:
                patches_df = keep_latest_per_key(patches_df, self.key, ["_patch"])
            upserts_df = patches_df.where(isnull("_removed")).drop("_removed", "_patch")
            upserts_df = upserts_df if by_key else keep(upserts_df)
            df = df.join(keys_df, self.key, "left_anti").unionByName(upserts_df)
        return df.select(*self._schema().names)

    def _patch_keys_are_small(self) -> bool:
        return _total(self._state["patches"], "key_bytes") <= limit(
            self.spark, "broadcastBytes"
        )

    def _scan_patches(self) -> DataFrame | None:
        tombstone_field = StructField("_removed", BooleanType())
        patch_dfs = [
            self._scan([patch], tombstone_field).withColumn("_patch", lit(patch_index))
            for patch_index, patch in enumerate(self._state["patches"])
        ]
        return reduce(DataFrame.unionByName, patch_dfs) if patch_dfs else None

    def _scan(self, folders: list[Folder], *extra_fields: StructField) -> DataFrame:
        schema = StructType([*self._schema(), *extra_fields])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*self._paths(folders))

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no finished table at {self.location}")
        return StructType.fromJson(self._state["schema"]).toNullable()

    def _conform(self, df: DataFrame) -> DataFrame:
        expected = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        if dict(df.dtypes) != expected:
            raise ValueError(
                f"{self.location} has the columns {expected}, not {dict(df.dtypes)}"
            )
        return df.select(*expected)

    def _paths(self, folders: list[Folder]) -> list[str]:
        return [f"{self.location}/data/{folder['name']}" for folder in folders]

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> list[Folder]:
        """Write `df` to a new folder and return its metadata in a list, or `[]` if it is empty."""
        folder = {"name": uuid.uuid4().hex}
        observation = Observation()
        key_bytes = row_bytes(StructType([df.schema[name] for name in self.key]))
        metrics = count("*").alias("rows"), F.sum(key_bytes).alias("key_bytes")
        if self._ranged:
            df = df.repartitionByRange(*dict.fromkeys([*self._order, *self.key]))
        df = df.sortWithinPartitions(*self._order) if self._order else df
        writer = df.observe(observation, *metrics).write.partitionBy(*partition_by)
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            self._paths([folder])[0]
        )
        folder.update(observation.get)
        return [folder] if folder["rows"] else []

    def _commit(self, **changes) -> None:
        state = {**self._state, **changes, "key": self.key, "order": self._order}
        if state != self._state:
            self._log.write(self._newest + 1, state)
            self._newest += 1
            self.version, self._state = self._newest, state


def _total(folders: list[Folder], metric: str) -> int:
    return sum(folder[metric] for folder in folders)
