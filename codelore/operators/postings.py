"""Approximate search over sparse vectors, such as hashed words, using impact-ordered posting lists.

A short query is similar to a chunk because they share a few non-zero dimensions, not because they
belong to the same cluster, so cell indexes perform poorly on such vectors. Instead, each vector is
added to the posting lists of its largest-magnitude dimensions. Each list is split into tiers of
decreasing weight, and a query scans the tiers with the highest potential contribution to cosine
similarity first (Anh and Moffat, SIGIR 2006; Bruch et al., SIGIR 2024).

Each posting stores its full vector in sparse form, so candidates are scored exactly as they are
read and pairs are never materialized as rows. No training is needed: a vector's tiers do not depend
on other vectors, so an incrementally synced index has the same postings as a full rebuild.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    xxhash64,
)

from codelore.operators.materialize import materialize
from codelore.operators.matrices import to_matrix, to_ragged_lists, to_sparse, unit_rows
from codelore.operators.memory import release_freed_memory
from codelore.operators.neighbours import hit_count, nearest
from codelore.operators.skew import build_key_filter

POSITIONS_PER_VECTOR = 6
EFFORT = 1.0

_DEFAULT_K = 3
_TIERS_PER_HALVING = 4
_TIERS_PER_LIST = 32
# Offsets tier boundaries from round weights, where rounding error could change a vector's tier.
_TIER_SHIFT = 0.1
_VECTOR_BATCH_SIZE = 2048
_SPARSE_TYPE = "struct<width: int, positions: array<int>, values: array<float>>"


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index of tier, key and sparse embedding rows.

    `sizes` holds the number of `postings` and distinct `vectors` in each tier.
    """

    postings: DataFrame
    sizes: DataFrame
    key: str = "row_no"


def build_postings(vectors: DataFrame, key: str) -> DataFrame:
    """Return tier, key and sparse embedding per posting; all vectors must have the same dimension.

    In addition to its per-dimension lists, every vector is added to a fallback list. Fallback tiers
    have negative IDs, double in size, and serve queries that find too few candidates elsewhere.
    """

    @arrow_udf(f"tiers array<long>, vector {_SPARSE_TYPE}")
    def encode_postings(embeddings: pa.Array) -> pa.Array:
        fields = (
            [_assign_tiers(matrix), to_sparse(matrix)]
            for matrix in _iter_matrix_batches(embeddings)
        )
        return pa.concat_arrays(
            pa.StructArray.from_arrays(f, ["tiers", "vector"]) for f in fields
        )

    fallback_tier = -1 - length(F.bin(xxhash64(key)))
    tier = explode(array_append("_posted.tiers", fallback_tier.cast("long")))
    return vectors.select(key, encode_postings("embedding").alias("_posted")).select(
        tier.alias("tier"), key, col("_posted.vector").alias("embedding")
    )


def compute_tier_sizes(postings: DataFrame) -> DataFrame:
    """Count the postings and distinct vectors in each tier."""
    vector_counts = postings.groupBy("tier", xxhash64("embedding")).count()
    size_aggs = F.sum("count").alias("postings"), count("*").alias("vectors")
    return vector_counts.groupBy("tier").agg(*size_aggs)


def update_tier_sizes(
    sizes: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Update tier sizes incrementally from the added and removed postings.

    Duplicate vectors added or removed in separate updates are not detected, so `vectors` becomes an
    estimate. It only affects how much data a query scans.
    """
    decrements = compute_tier_sizes(removed).select(
        "tier", -col("postings"), -col("vectors")
    )
    n_postings = F.sum("postings")
    n_vectors = greatest(F.sum("vectors"), lit(1))
    size_aggs = n_postings.alias("postings"), least(n_vectors, n_postings).alias(
        "vectors"
    )
    updated = (
        sizes.union(compute_tier_sizes(added))
        .union(decrements)
        .groupBy("tier")
        .agg(*size_aggs)
    )
    return updated.where(col("postings") > 0)


def choose_tiers(
    queries: DataFrame, sizes: DataFrame, k: int | str, effort: float
) -> DataFrame:
    """Add the `tiers` to scan for each query, in descending order of impact.

    Out of n distinct vectors, a query scans about `effort` * n ** 0.75, or up to twice as many if
    its weight is spread over many dimensions. For `k` above 3, the budget grows with sqrt(k).
    Duplicate vectors count once, so they cannot exhaust the budget.
    """
    # Safe to collect: there are at most 64 tiers per dimension, regardless of index size.
    tier_sizes = (
        sizes.select("tier", "vectors").toArrow().sort_by([("tier", "descending")])
    )
    tiers, counts = (column.to_numpy() for column in tier_sizes.columns)
    fallback_tiers = tiers[tiers < 0]
    fallback_counts = counts[tiers < 0]
    base_budget = effort * fallback_counts.sum() ** 0.75

    @arrow_udf("array<long>")
    def select_tiers(embeddings: pa.Array, hit_counts: pa.Array) -> pa.Array:
        unit_vectors = (
            row
            for matrix in _iter_matrix_batches(embeddings)
            for row in unit_rows(matrix)
        )
        vectors_per_tier = np.zeros(2 * len(embeddings[0]) * _TIERS_PER_LIST, np.int64)
        vectors_per_tier[tiers[tiers >= 0]] = counts[tiers >= 0]
        selected = []
        for unit_vector, query_k in zip(
            unit_vectors, hit_counts.fill_null(0).to_pylist()
        ):
            ranked = _tiers_by_impact(unit_vector)
            ranked = ranked[vectors_per_tier[ranked] > 0]
            budget_factor = min(math.sqrt(np.abs(unit_vector).sum() / 2), 2)
            budget_factor *= math.sqrt(max(query_k / _DEFAULT_K, 1))
            # The minimum budget covers enough postings to guarantee k distinct keys.
            budget = max(
                budget_factor * base_budget, query_k * (POSITIONS_PER_VECTOR + 1)
            )
            cumulative_counts = np.cumsum(
                np.append(vectors_per_tier[ranked], fallback_counts)
            )
            selected.append(
                np.append(ranked, fallback_tiers)[
                    : np.searchsorted(cumulative_counts, budget) + 1
                ].copy()
            )
        return pa.array(selected, pa.list_(pa.int64()))

    return queries.withColumn("tiers", select_tiers("embedding", hit_count(k)))


def search_postings(
    queries: DataFrame,
    index: PostingIndex,
    query_key: str,
    k: int | str = 3,
    effort: float = EFFORT,
) -> DataFrame:
    """Find `k` approximate nearest neighbours per query, with exact cosine scores.

    Query embeddings must match the index dimension. `k` is a number or a column name. A query gets
    `k` hits if the index has enough items, and its results do not depend on the other queries. Only
    tiers required by at least one query are read. The output columns match `neighbours.nearest`.
    """

    @arrow_udf(_SPARSE_TYPE)
    def sparsify(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(to_sparse, _iter_matrix_batches(embeddings)))

    prepared_queries = queries.select(query_key, "embedding", hit_count(k)).where(
        col("k") > 0
    )
    routed = choose_tiers(prepared_queries, index.sizes, "k", effort).withColumnRenamed(
        "tiers", "spaces"
    )
    routed = materialize(routed.withColumn("embedding", sparsify("embedding")))
    candidate_postings = build_key_filter(
        routed.select(explode("spaces").alias("tier")).distinct()
    )(index.postings)
    items = candidate_postings.withColumnRenamed("tier", "space")
    search_options = {
        "by_space": True,
        "spaces_are_cells": True,
        "spaces_overlap": True,
    }
    return nearest(routed, items, query_key, [index.key], k="k", **search_options)


def _iter_matrix_batches(embeddings: pa.Array) -> Iterator[np.ndarray]:
    release_freed_memory()
    starts = range(0, len(embeddings), _VECTOR_BATCH_SIZE)
    return (
        to_matrix(embeddings[start : start + _VECTOR_BATCH_SIZE]) for start in starts
    )


def _assign_tiers(matrix: np.ndarray) -> pa.Array:
    """Return each row's tiers in the posting lists of its largest-magnitude dimensions."""
    top_positions = np.argsort(-np.abs(matrix), axis=1, kind="stable")[
        :, :POSITIONS_PER_VECTOR
    ]
    weights = np.take_along_axis(unit_rows(matrix), top_positions, axis=1)
    nonzero = weights != 0
    depths = np.floor(
        _TIER_SHIFT - _TIERS_PER_HALVING * np.log2(np.abs(weights[nonzero]))
    )
    depths = np.minimum(depths, _TIERS_PER_LIST - 1).astype(np.int64)
    return to_ragged_lists(
        _top_tiers(top_positions[nonzero], weights[nonzero]) + depths, nonzero.sum(1)
    )


def _tiers_by_impact(unit_vector: np.ndarray) -> np.ndarray:
    """Return all tiers of a query's posting lists, by descending contribution to the cosine."""
    positions = np.flatnonzero(unit_vector)
    depths = np.arange(_TIERS_PER_LIST)
    tiers = _top_tiers(positions, unit_vector[positions])[:, None] + depths
    impacts = (
        np.log2(np.abs(unit_vector[positions]))[:, None] * _TIERS_PER_HALVING - depths
    )
    return tiers.ravel()[np.argsort(-impacts.round(6).ravel(), kind="stable")]


def _top_tiers(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the first tier of each weight's posting list; a dimension has one list per sign."""
    return (2 * positions + (weights < 0)) * _TIERS_PER_LIST
