"""Clustering of near-duplicate rows by connected components over similarity links.

Rows with identical content form an equivalence class with a `digest`, a minimum id `first_id` and a
row count `copies`. Only classes are compared. Each task aggregates its links to one row per class,
so the pairs within a large cluster are never materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from codelore.operators.materialize import measure_staged, stage
from codelore.operators.skew import skew_lookup_join

LINK_STATS_SCHEMA = "digest binary, first_id long, root long, n_links long"
# Number of edges a single task can process in about 100 MB of memory.
EDGES_PER_TASK = 1_000_000


class LinkStats:
    """Tracks link counts and connected components for the classes within one task."""

    def __init__(self, classes: pa.Table):
        self._classes = classes
        self._copies = classes["copies"].to_numpy()
        self.n_links = np.zeros(len(classes), np.int64)
        self._roots = np.arange(len(classes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the classes at these indices. Pass each link only once."""
        np.add.at(self.n_links, left, self._copies[right])
        np.add.at(self.n_links, right, self._copies[left])
        _union_sets(self._roots, left, right)

    def hubs(self) -> np.ndarray:
        """Return, for each class, the index of the class with the most links in its component."""
        degree_order = np.lexsort((self._classes["first_id"].to_numpy(), -self.n_links))
        roots, first_indices = np.unique(self._roots[degree_order], return_index=True)
        return degree_order[first_indices][np.searchsorted(roots, self._roots)]

    def rows(self) -> pa.Table:
        """Return each linked class with its count of linked rows and its local component root."""
        table = self._classes.select(["digest", "first_id"])
        table = table.append_column("root", table["first_id"].take(self._roots))
        return table.append_column("n_links", pa.array(self.n_links)).filter(
            self.n_links > 0
        )


def assign_components(
    df: DataFrame, classes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to a DataFrame with `id` and `digest` columns.

    Exact duplicates are linked to each other. Rows with a null digest have no links.
    """
    link_stats = stage(link_stats)
    external_links = link_stats.groupBy("digest").agg(F.sum("n_links").alias("outside"))
    n_links = col("copies") - 1 + coalesce("outside", lit(0))
    linked = classes.join(external_links, "digest", "left").where(n_links > 0)
    linked = stage(linked.select("digest", "first_id", n_links.alias("n_links")))
    df = stage(skew_lookup_join(df, linked, ["digest"], "left").drop("digest"))
    edges = link_stats.select("first_id", "root").union(df.select("id", "first_id"))
    return (
        skew_lookup_join(df, connected_components(edges), ["id"], "left")
        .withColumn("component_id", coalesce("component_id", "id"))
        .fillna(0, ["n_links"])
        .drop("first_id")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (id, component_id) for each non-root node, where the root is the component's minimum.

    `edges` has two integer columns. Large-star and small-star steps alternate until only stars
    remain (Kiveris et al., SoCC 2014). Neither step collects a node's neighbours, and the edges are
    materialized after each. Once at most `edges_per_task` edges remain, a single task finishes.
    """
    while True:
        edges = measure_staged(_orient_edges(edges).distinct())
        if edges.rows <= edges_per_task:
            return edges.df.coalesce(1).mapInArrow(
                _find_local_components, "id long, component_id long"
            )
        symmetric_edges = edges.df.union(edges.df.select("other", "id"))
        nodes = symmetric_edges.groupBy("id").agg(
            F.min(least("id", "other")).alias("least"), count("*").alias("degree")
        )
        is_unconverged = (col("least") < col("id")) & (col("degree") > 1)
        nodes = measure_staged(nodes.where(is_unconverged).drop("degree"))
        if not nodes.rows:
            return edges.df.withColumnRenamed("other", "component_id")
        edges = _small_star(_large_star(edges.df, nodes.df))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find over the edges in place. `roots` maps each index to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    _union_sets(roots, *indices.reshape(2, -1))
    yield pa.record_batch({"id": ids, "component_id": ids[roots]}).filter(
        ids != ids[roots]
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `id` to the smaller `other`, dropping self-loops and nulls."""
    valid_edges = edges.toDF("one", "two").where(col("one") != col("two"))
    return valid_edges.select(
        greatest("one", "two").alias("id"), least("one", "two").alias("other")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that node's minimum neighbour."""
    joined = skew_lookup_join(
        edges, min_neighbours.withColumnRenamed("id", "other"), ["other"], "left"
    )
    return stage(
        joined.select("id", coalesce("least", "other").alias("other")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("id").agg(F.min("other").alias("least"))
    source = when(col("other") == col("least"), col("id")).otherwise(col("other"))
    return skew_lookup_join(edges, min_neighbours, ["id"]).select(source, "least")
