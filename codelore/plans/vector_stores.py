"""Persist vectors as k-means cells, topic centroids, or quantized to a quarter of their size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from codelore.operators.approximate import quantize_vectors
from codelore.operators.cells import find_topics, fit_kmeans_cells
from codelore.sources.stored_table import StoredTable


def store_converged_cells(
    vectors: DataFrame, location: str, key: str = "row_no"
) -> DataFrame:
    """Store the result of `fit_kmeans_cells` and return the stored vectors.

    Writes the "centres" and "vectors" tables under `location`; the latter is partitioned by cell.
    """
    spark = vectors.sparkSession
    assignments, centroids = fit_kmeans_cells(vectors, key)
    StoredTable(spark, f"{location}/centres", ["cell"]).replace(centroids)
    table = StoredTable(spark, f"{location}/vectors", [key])
    return table.replace(
        assignments.hint("rebalance", col("cell")), partition_by=["cell"]
    )


def store_topics(
    vectors: DataFrame, key: str, location: str, num_topics: int = 20
) -> DataFrame:
    """Store the centroids from `find_topics`, and return each vector's topic assignment."""
    assignments, centroids = find_topics(vectors, key, num_topics)
    StoredTable(vectors.sparkSession, location, ["topic"]).replace(centroids)
    return assignments


def create_compact_index(
    vectors: DataFrame, location: str, key: str = "row_no"
) -> DataFrame:
    """Quantize and store the output of `select_valid_vectors`, and return the stored rows."""
    StoredTable(vectors.sparkSession, location, [key]).replace(
        quantize_vectors(vectors)
    )
    return open_compact_index(vectors.sparkSession, location)


def open_compact_index(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored quantized vectors, which `retrieve_by_vector` can search directly."""
    return StoredTable(spark, location).read()
