"""Default settings and helpers shared by the built-in queries."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from codelore.models import ExtractiveModel, HashEmbedder
from codelore.operators.index import VectorIndex, build_transient_index
from codelore.operators.skew import spread
from codelore.plans.indexing import create_index
from codelore.session import new_temp_path
from codelore.sources.tables import read_table, table_path

EMBEDDER = HashEmbedder(256)
CHAT_MODEL = ExtractiveModel()

# The hosted embedding model that the deployed index is expected to use.
DEPLOYED_EMBEDDER = "dense-v2"
DEPLOYED_WIDTH = 64

# Separates a job's initial run from its incremental run, and training rows from scoring rows.
CUTOFF = datetime(2025, 3, 10, tzinfo=timezone.utc)


def get_notebook_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the workspace listing and notebook export tables."""
    return table_path(data_dir, "workspace_entries"), table_path(
        data_dir, "notebook_exports"
    )


def read_deployed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deployed chunk table, partitioned across cores for parallel text processing."""
    return spread(read_table(spark, data_dir, "code_chunks"))


def build_deployed_index(spark: SparkSession, data_dir: str) -> VectorIndex:
    """Build a transient index of the deployed chunks for a single search."""
    return build_transient_index(read_deployed_chunks(spark, data_dir), EMBEDDER)


def store_deployed_index(
    spark: SparkSession, data_dir: str, approximate: bool = False
) -> str:
    """Build and store the index of the deployed chunks, and return its location."""
    location = new_temp_path(spark, "chunk-index")
    create_index(
        read_deployed_chunks(spark, data_dir),
        location,
        EMBEDDER,
        approximate=approximate,
    )
    return location


def row_nos() -> Column:
    """Return a column with each row's passage keys in rank order."""
    return col("passages.id").alias("row_nos")
