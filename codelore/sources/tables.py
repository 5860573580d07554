"""Read Parquet input tables and manage the chunk table in the Spark catalog."""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from codelore.schemas import CHUNK_SCHEMA, TABLE_SCHEMAS, conform_to_schema
from codelore.session import new_temp_path

# Suffix of a fully written staging table that is about to replace its target.
_STAGING_SUFFIX = "__codelore_next"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named input table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_validated_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` and validate it against the schema of table `name`."""
    return conform_to_schema(
        spark.read.parquet(path), TABLE_SCHEMAS[name], f"{name} at {path}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named input table from a data folder."""
    return read_validated_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several named input tables from a data folder."""
    return [read_table(spark, data_dir, name) for name in names]


def conform_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunk table's six columns with the order and types defined by its schema."""
    return conform_to_schema(chunks, CHUNK_SCHEMA, "chunks")


def write_chunk_table(chunks: DataFrame, table: str) -> DataFrame:
    """Overwrite the named chunk table with `chunks` and return the stored rows."""
    return replace_table(conform_chunks(chunks), table)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace the data and schema of a catalog table and return the stored rows.

    Spark's built-in overwrite drops the table before writing. This writes a staging table first,
    so a failed job leaves the old table intact and `df` can read from it. If a job fails during the
    rename, `open_table` still finds the data and the next replacement completes the rename.
    """
    spark, (database, _, name) = df.sparkSession, table.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    folder = f"{database_uri}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    _promote_staging_table(spark, table)
    spark.catalog.createTable(f"{table}{_STAGING_SUFFIX}", folder, "parquet", df.schema)
    _promote_staging_table(spark, table)
    return spark.table(table)


def open_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest fully written version of a table without modifying the catalog."""
    # A concurrent writer may rename the staging table between any two of these lookups.
    for name in (f"{table}{_STAGING_SUFFIX}", table, f"{table}{_STAGING_SUFFIX}"):
        with suppress(AnalysisException):
            if spark.catalog.tableExists(name):
                return spark.table(name)
    return spark.table(table)


def new_temp_table_name(spark: SparkSession, name: str) -> str:
    """Create a database under the shared folder and return a qualified table name in it."""
    database = f"codelore_{uuid.uuid4().hex}"
    location = new_temp_path(spark, "tables").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return f"{database}.{name}"


def _promote_staging_table(spark: SparkSession, table: str) -> None:
    identifiers = {"table": table, "successor": f"{table}{_STAGING_SUFFIX}"}
    if spark.catalog.tableExists(identifiers["successor"]):
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})
        spark.sql(
            "ALTER TABLE IDENTIFIER(:successor) RENAME TO IDENTIFIER(:table)",
            identifiers,
        )
