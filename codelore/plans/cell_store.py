"""Storage for cells (clusters of similar vectors), rebalanced on each sync to stay within limits.

The root table holds each cell's centroid, radius and size. It pins the versions of two child
tables, so writing it commits a change. "vectors" is clustered by cell, which lets readers skip the
pages of all other cells. "directory" maps the hash of a key or vector to its cell, so a sync reads
only the cells it modifies.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from codelore.operators.approximate import CellIndex, train_centres
from codelore.operators.cell_upkeep import (
    CellLimits,
    describe_cells,
    rebalance_cells,
    assign_new_vectors,
    vector_digest,
)
from codelore.operators.cells import Centres, compute_spherical_centres
from codelore.operators.materialize import Measured, materialize, measure
from codelore.operators.skew import skew_lookup_join
from codelore.sources.stored_table import StoredTable


class CellStore:
    """The cell index stored at `location`, as of its latest commit or an earlier `version`."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self._cells = StoredTable(spark, location, ["cell"], version=version)

    @property
    def version(self) -> int:
        """The version number of this snapshot."""
        return self._cells.version

    def open(self) -> CellIndex:
        """Load the cell index for searching."""
        cell_stats = self._cells.read()
        properties = self._cells.properties
        centres = Centres(
            Measured(cell_stats, self._cells.stored_rows, properties["bytes"], {}), True
        )
        return CellIndex(
            self._tables(properties["key"])[0].read(), centres, properties["key"]
        )

    def build(
        self, vectors: DataFrame, key: str = "row_no", shape: CellLimits = CellLimits()
    ) -> CellIndex:
        """Train new cells on the output of `select_valid_vectors` and return the reloaded index.

        Training targets the middle of the limits in `shape`; every later sync enforces them.
        """
        centres = train_centres(vectors, key, shape.first_cells)
        assigned = centres.with_nearby(vectors, 1).withColumn("own", col("nearby")[0])
        assigned = materialize(
            assigned.select(key, "embedding", "space", vector_digest(), "own.*")
        )
        table, directory = self._tables(key)
        stored_vectors = table.replace(assigned.drop("gap"))
        directory.replace(_build_directory_entries(stored_vectors, key))
        return self._publish(
            describe_cells(assigned, centres.table), table, directory, shape
        )

    def sync(self, upserts: DataFrame, deletes: DataFrame | None = None) -> CellIndex:
        """Apply vector upserts and deletes by key. A key present in both inputs is upserted.

        Cells are created, split and merged by `cell_upkeep`. Only incoming or reassigned rows are
        written.
        """
        index = self.open()
        shape = CellLimits(**self._cells.properties["shape"])
        key, (table, directory) = index.key, self._tables(index.key)
        upserts = materialize(
            upserts.select(key, "embedding", "space", vector_digest())
        )
        keys = upserts.select(key)
        if deletes is not None:
            keys = materialize(
                keys.union(deletes.select(col(key).cast(keys.dtypes[0][1])))
            )
        locators = keys.select(xxhash64(key).alias("locator")).union(
            upserts.select("digest")
        )
        matched_entries = materialize(directory.rows_for(locators))
        stale_entries = measure(
            matched_entries.where("of_key").join(keys, key, "left_semi")
        )
        cell_by_digest = matched_entries.groupBy("space", "digest").agg(
            F.min("cell").alias("twins_cell")
        )
        current_cells = self._cells.read()
        current_version = self.version
        new_vectors = skew_lookup_join(
            upserts, cell_by_digest, ["space", "digest"], "left"
        )
        new_vectors = assign_new_vectors(
            new_vectors, index.centres, shape, current_version
        )

        def read_retained_vectors(cells: DataFrame) -> DataFrame:
            return skew_lookup_join(
                table.rows_for(cells), stale_entries.select(key), [key], "left_anti"
            )

        affected_cells = new_vectors.select("cell").union(
            stale_entries.df.select("cell")
        )
        members, replaced_cells = rebalance_cells(
            current_cells,
            new_vectors,
            affected_cells,
            read_retained_vectors,
            shape,
            current_version,
        )
        moved = members.where(~col("cell").eqNullSafe(col("held_in")))
        stale_assignments = stale_entries.df.select("cell", key).union(
            moved.select("held_in", key).dropna()
        )
        table.upsert(moved.drop("held_in"), remove=stale_assignments)
        directory.upsert(
            _build_directory_entries(moved, key),
            remove=_build_directory_entries(stale_entries.df, key),
        )
        updated_cells = describe_cells(
            members, measure(compute_spherical_centres(members))
        )
        cells = current_cells.join(replaced_cells, "cell", "left_anti").unionByName(
            updated_cells
        )
        return self._publish(cells, table, directory, shape)

    def _tables(self, key: str) -> tuple[StoredTable, StoredTable]:
        def open_table(name: str, sort_col: str) -> StoredTable:
            location = f"{self._cells.location}/{name}"
            version = self._cells.properties.get(name, 0)
            return StoredTable(
                spark, location, [sort_col, key], [sort_col], version, ranged=True
            )

        spark = self._cells.spark
        return open_table("vectors", "cell"), open_table("directory", "locator")

    def _publish(
        self,
        cells: DataFrame,
        table: StoredTable,
        directory: StoredTable,
        shape: CellLimits,
    ) -> CellIndex:
        cells = measure(cells)
        versions = {"vectors": table.version, "directory": directory.version}
        properties = {"key": table.key[1], "bytes": cells.size, "shape": asdict(shape)}
        self._cells.replace(cells.df, **properties, **versions)
        return self.open()


def _build_directory_entries(vectors: DataFrame, key: str) -> DataFrame:
    """Build two directory entries per vector: one for its key hash and one for its digest."""
    exploded = vectors.withColumn("of_key", explode(lit([True, False])))
    locator = when(col("of_key"), xxhash64(key)).otherwise(col("digest"))
    return exploded.select(
        locator.alias("locator"), "of_key", key, "space", "digest", "cell"
    )
