"""Exact dot products of small-count vectors, such as hashed word counts, for use inside tasks.

All vectors use one byte per element. Their dot products are integers, which can be computed much
more cheaply than with a plain matrix multiplication.
"""

from collections.abc import Iterator

import numpy as np

from codelore.operators.matrices import positions_within_runs, group_indices_by_value

# Summing table rows is worthwhile when a query's L1 norm is at most this fraction of the width.
_MAX_TERM_SHARE = 0.25
# An accumulator of this size fits in the CPU cache together with its addends.
_SUM_BUFFER_BYTES = 1 << 17
# Limit the pairs so the lookup table also fits in cache. Only frequent pairs are worth a row.
_PAIRING_ROUNDS = 4
_PAIRS_PER_ROUND = 128
_MIN_PAIR_FREQUENCY = 16
# A double represents integers of this many bits exactly, including the sign.
_EXACT_BITS = 54
# Bit fields per double; six is the maximum that leaves room for a byte in each.
_FIELDS = np.arange(6, 0, -1)
_MATMUL_BATCH_SIZE = 128

# Batches of (indices into a subset of queries, one row of per-item values for each index).
CandidateBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class QueryTerms:
    """Queries encoded as short sums of terms, each a row of a lookup table built from the items.

    The table has a zero row, one row per dimension, the negation of each of those, and precomputed
    sums of pairs of earlier rows that co-occur in many queries, such as the words of a common phrase.
    `counts` holds each query's term count, which exceeds `most` if the query is too long to encode.
    """

    def __init__(self, queries: np.ndarray):
        num_queries, width = queries.shape
        self.height, self.pairs = 1 + 2 * width, []
        self.most = min(_MAX_TERM_SHARE * width, np.iinfo(np.int8).max)
        l1_norms = np.abs(queries).sum(axis=1)
        is_short = l1_norms <= self.most
        short_ids = np.flatnonzero(is_short)
        query_ids, dims = np.divmod(np.flatnonzero(queries[short_ids] != 0), width)
        values = queries[short_ids[query_ids], dims]
        terms = (1 + dims + width * (values < 0)).repeat(np.abs(values))
        query_ids = short_ids[query_ids].repeat(np.abs(values))
        for _ in range(_PAIRING_ROUNDS):
            query_ids, terms = self._paired(query_ids, terms)
        self.counts = np.where(
            is_short, np.bincount(query_ids, minlength=num_queries), l1_norms
        )
        self.columns = np.zeros(
            (self.counts[short_ids].max(initial=1), num_queries), np.int32
        )
        self.columns[positions_within_runs(query_ids), query_ids] = terms

    def dots(
        self,
        query_ids: np.ndarray,
        items: np.ndarray,
        thresholds: np.ndarray,
        dtype: type,
    ) -> CandidateBatches:
        """Yield indices into `query_ids` and dot products for queries that reach their threshold.

        `query_ids` must be sorted by ascending term count, and all products must fit in `dtype`.
        """
        table = self._table(items, dtype)
        term_counts = np.maximum(self.counts[query_ids], 1)
        batch_size = max(1, _SUM_BUFFER_BYTES // table[0].nbytes)
        for start in range(0, len(query_ids), batch_size):
            batch = slice(start, start + batch_size)
            dots = _sum_term_rows(
                table,
                self.columns[: term_counts[batch][-1]].take(query_ids[batch], axis=1),
            )
            candidates = (dots.max(axis=1) >= thresholds[batch]).nonzero()[0]
            yield start + candidates, dots.take(candidates, axis=0)

    def _paired(
        self, query_ids: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query's terms by descending frequency and merge the top pairs into new terms."""
        height = self.height
        by_frequency = np.argsort(-np.bincount(terms, minlength=height), kind="stable")
        query_ids, ranks = np.divmod(
            np.sort(query_ids * height + np.argsort(by_frequency)[terms]), height
        )
        terms = by_frequency[ranks]
        pair_starts = np.flatnonzero(
            (positions_within_runs(query_ids)[:-1] % 2 == 0) & (np.diff(query_ids) == 0)
        )
        pair_codes = terms[pair_starts] * height + terms[pair_starts + 1]
        pairs, frequencies = np.unique(pair_codes, return_counts=True)
        top_indices = np.argsort(-frequencies, kind="stable")[:_PAIRS_PER_ROUND]
        pairs = np.sort(
            pairs[top_indices[frequencies[top_indices] >= _MIN_PAIR_FREQUENCY]]
        )
        if not len(pairs):
            return query_ids, terms
        self.pairs.append((height, *np.divmod(pairs, height)))
        self.height += len(pairs)
        is_selected = np.isin(pair_codes, pairs)
        pair_starts = pair_starts[is_selected]
        terms[pair_starts] = height + np.searchsorted(pairs, pair_codes[is_selected])
        return np.delete(query_ids, pair_starts + 1), np.delete(terms, pair_starts + 1)

    def _table(self, items: np.ndarray, dtype: type) -> np.ndarray:
        num_items, width = items.shape
        table = np.zeros((self.height, num_items), dtype)
        table[1 : 1 + width] = items.T
        np.negative(table[1 : 1 + width], out=table[1 + width : 1 + 2 * width])
        # A pair's row may overflow and wrap; a query's final sum is still correct if it fits the dtype.
        for start, left, right in self.pairs:
            np.add(table[left], table[right], out=table[start : start + len(left)])
        return table


def packed_dot_products(
    queries: np.ndarray,
    query_ids: np.ndarray,
    items: np.ndarray,
    thresholds: np.ndarray,
    upper_bounds: np.ndarray,
) -> CandidateBatches:
    """Yield indices into `query_ids` and dot products for queries that may reach their threshold.

    Several items are packed as bit fields into each double of a matrix multiplication. A query's
    upper bound is its norm times the largest item norm, which no partial sum can exceed. It
    determines how narrow the fields can be while keeping the product exact.
    """
    layouts = np.searchsorted(2.0 ** (_EXACT_BITS // _FIELDS - 1) - 1, upper_bounds)
    for layout, indices in group_indices_by_value(layouts).items():
        packed = _PackedItems(items, int(_FIELDS[layout]))
        for start in range(0, len(indices), _MATMUL_BATCH_SIZE):
            batch = indices[start : start + _MATMUL_BATCH_SIZE]
            candidates, dots = packed.dots(
                queries.take(query_ids[batch], axis=0), thresholds[batch]
            )
            yield batch[candidates], dots


class _PackedItems:
    """Bit-packed items: one block of items per field, shifted into position and summed."""

    def __init__(self, items: np.ndarray, num_fields: int):
        field_bits, (self.count, width) = _EXACT_BITS // num_fields, items.shape
        self.shifts = range(0, num_fields * field_bits, field_bits)
        self.half = 1 << (field_bits - 1)
        self.ones = sum(1 << shift for shift in self.shifts)
        block_size = -(-self.count // num_fields)
        self.matrix = np.zeros((block_size, width))
        for start, shift in zip(range(0, self.count, block_size), self.shifts):
            block = items[start : start + block_size]
            self.matrix[: len(block)] += block * 2.0**shift

    def dots(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of queries that may reach their threshold."""
        packed_dots = (queries.astype(np.float64) @ self.matrix.T).astype(np.int64)
        # The bias sets a field's top bit when it reaches the threshold. A field that goes negative
        # borrows from the next one, but then has its own top bit set, so no candidate is missed.
        biases = (
            self.half - np.ceil(thresholds.clip(0, self.half)).astype(np.int64)
        ) * self.ones
        top_bits = np.bitwise_or.reduce(packed_dots + biases[:, None], axis=1) & (
            self.half * self.ones
        )
        candidates = ((top_bits != 0) | (thresholds <= 0)).nonzero()[0]
        packed_dots = packed_dots[candidates] + self.half * self.ones
        block_size = len(self.matrix)
        dots = np.empty((len(candidates), len(self.shifts) * block_size), np.float32)
        for field, shift in enumerate(self.shifts if len(candidates) else ()):
            biased_dots = (packed_dots >> shift) & (2 * self.half - 1)
            dots[:, field * block_size : (field + 1) * block_size] = (
                biased_dots - self.half
            )
        return candidates, dots[:, : self.count]


def _sum_term_rows(table: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the rows of `table` indexed by each column of `terms`."""
    if terms.size * table[0].nbytes <= _SUM_BUFFER_BYTES:
        return np.add.reduce(table.take(terms, axis=0), axis=0, dtype=table.dtype)
    sums = table.take(terms[0], axis=0)
    addends = np.empty_like(sums)
    for term in terms[1:].astype(np.intp):
        # Indices are always in range; mode="clip" only avoids the default mode's output buffering.
        sums += table.take(term, axis=0, out=addends, mode="clip")
    return sums
