"""Top-k scoring within one search task: one block of queries against a stream of items.

Items are processed in small groups of similar norm. One matrix product gives a group's approximate
cosines, which together with the norms bound the scores for every metric. Only pairs that could
still be in a query's top k are scored exactly, so the hits match those of a brute-force search.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from codelore.operators.counts import CandidateBatches, QueryTerms, packed_dot_products
from codelore.operators.matrices import (
    split_and_downcast,
    downcast_embeddings,
    positions_within_runs,
    group_indices_by_value,
    squared_norms,
    to_matrix,
    unit_rows,
    vector_widths,
)
from codelore.operators.memory import release_freed_memory

METRICS = ("cosine", "dot", "l2")

_ITEMS_PER_GROUP = 512
# Count-vector batches are coalesced up to this size. Larger sorts narrow each group's norm range.
_POOL_BYTES = 4 << 20
_ROUGH_SCORES_AT_ONCE = 1 << 19
_SCALING_BATCH_SIZE = 1 << 15
_EXACT_SCORE_BATCH_SIZE = 1 << 8
# The product of this many queries with a group fits in the CPU cache.
_MATMUL_BATCH_SIZE = 256
_FILTER_BATCH_SIZE = 64
# A task flushes its candidates early above this count, e.g. when queries request all items.
_LONG_SHORTLIST = 1 << 19
# If a query's candidates in a group exceed k by more than this, prune them by approximate score.
_CANDIDATE_OVERFLOW_FACTOR = 4
# Skipping zeros speeds up the matrix product when query density is at most this.
_MAX_SPARSE_SHARE = 0.08
_SPARSE_QUERY_BATCH_SIZE = 8
# Scores are rounded to 6 decimals, so two that differ by less than this may tie.
_SCORE_STEP = 1e-6
_RELATIVE_ERROR = 1e-9


def best_matches(
    queries: pa.Table,
    item_batches: Iterable[pa.RecordBatch],
    item_key: Sequence[str],
    metrics: Sequence[str],
    spaces_overlap: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield candidates that include all true hits, usually `k` per query and metric.

    Queries have the columns query, embedding, k, spaces and optionally as_of. Items have their key,
    embedding, space and optionally valid_from and valid_to, and may be presorted by
    `sort_item_batch`. Timestamps are integers. If `spaces_overlap` is set, rows with the same key
    represent one item that belongs to several spaces.
    """
    release_freed_memory()
    yield from _generate_candidates(
        queries, item_batches, item_key, metrics, spaces_overlap
    )
    release_freed_memory()


def _generate_candidates(
    queries: pa.Table,
    item_batches: Iterable[pa.RecordBatch],
    item_key: Sequence[str],
    metrics: Sequence[str],
    spaces_overlap: bool,
) -> Iterator[pa.RecordBatch]:
    scorers = [
        (dim, _Scorer(query_batch, item_key, metrics, spaces_overlap))
        for dim, rows in group_indices_by_value(
            vector_widths(queries["embedding"])
        ).items()
        for query_batch in split_and_downcast(_take_rows(queries, rows))
    ]
    max_k = pc.max(queries["k"]).as_py() or 1
    for items in sort_item_batches(item_batches, item_key, max_k):
        for dim, scorer in scorers:
            if dim == vector_widths(items["embedding"][:1])[0]:
                yield from scorer.search(items)
    for _, scorer in scorers:
        for ranking in scorer.rankings:
            yield from ranking.release()


def sort_item_batches(
    batches: Iterable[pa.RecordBatch], item_key: Sequence[str], most: int
) -> Iterator[pa.RecordBatch]:
    """Yield sorted item batches, applying `sort_item_batch` to those not yet sorted."""
    for batch in _coalesce_count_batches(batches):
        yield from (
            [batch]
            if "_length" in batch.schema.names
            else sort_item_batch(batch, item_key, most)
        )


def sort_item_batch(
    batch: pa.RecordBatch, item_key: Sequence[str], most: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per vector dimension, sorted by space and descending norm.

    `most` is the largest k of any query. Adds `_length` (the norm) and `_place` (the position in
    key order).
    """
    batch = downcast_embeddings(batch)
    scope_cols = [
        name
        for name in ("space", "valid_from", "valid_to")
        if name in batch.schema.names
    ]
    key_order = pc.sort_indices(
        batch, [(name, "ascending") for name in item_key]
    ).to_numpy()
    for rows in group_indices_by_value(
        vector_widths(batch["embedding"])[key_order]
    ).values():
        items = batch.take(key_order[rows])
        vectors = to_matrix(items["embedding"])
        scopes = np.column_stack([items[name].to_numpy() for name in scope_cols])
        norms = np.sqrt(squared_norms(vectors))
        keep_idx = _first_k_duplicates(vectors, scopes, most)
        order = keep_idx[np.lexsort((-norms[keep_idx], scopes[keep_idx, 0]))]
        items = items.take(order).append_column("_place", pa.array(order))
        yield items.append_column("_length", pa.array(norms[order]))


def exact_scores(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Compute row-wise scores of two matrices in double precision, rounded to 6 decimals."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    if metric == "l2":
        scores = -np.sqrt(squared_norms(left - right))
    else:
        scores = np.einsum("ij,ij->i", left, right)
    if metric == "cosine":
        norm_products = np.sqrt(squared_norms(left) * squared_norms(right))
        scores /= np.where(norm_products > 0, norm_products, 1)
    # Round half away from zero, as in SQL. Adding 0.0 turns -0.0 into 0.0.
    return np.copysign(np.floor(np.abs(scores) * 1e6 + 0.5), scores) / 1e6 + 0.0


class _ItemGroup:
    """A contiguous slice of items from one space, as sorted by `sort_item_batch`."""

    def __init__(self, items: pa.RecordBatch):
        self.items = items
        self.vectors = to_matrix(items["embedding"])
        self.lengths = items["_length"].to_numpy()
        self.longest, self.shortest = self.lengths[[0, -1]]
        self.cosine_error = (self.vectors.shape[1] + 8) * float(
            np.finfo(np.float32).eps
        )

    @cached_property
    def by_position(self) -> np.ndarray:
        """The items' unit vectors, transposed to one column per item."""
        return np.ascontiguousarray(unit_rows(self.vectors).astype(np.float32).T)

    def valid_at(self, timestamps: np.ndarray) -> np.ndarray:
        """Return a mask of which items are valid at each timestamp."""
        starts, ends = (
            self.items[name].to_numpy() for name in ("valid_from", "valid_to")
        )
        return (starts <= timestamps[:, None]) & (timestamps[:, None] < ends)

    def spans(self, timestamps: np.ndarray) -> np.ndarray:
        """Return a mask of the timestamps between the earliest valid_from and latest valid_to."""
        starts, ends = (
            self.items[name].to_numpy() for name in ("valid_from", "valid_to")
        )
        return (starts.min() <= timestamps) & (timestamps < ends.max())


class _QueryBatch:
    """Queries of one dimension, with methods to compute approximate cosines against a group.

    A short text hashes to a sparse vector of small counts. Its dot products with other count
    vectors are then a sum of a few int8 rows, its `terms`, which is exact and much cheaper than a
    matrix product. Longer texts use multiplication, with several items packed together.
    """

    def __init__(self, queries: pa.Table):
        self.names = queries["query"]
        self.k = queries["k"].to_numpy()
        self.as_of = (
            queries["as_of"].to_numpy() if "as_of" in queries.column_names else None
        )
        self.vectors = to_matrix(downcast_embeddings(queries)["embedding"])
        self.lengths = np.sqrt(squared_norms(self.vectors))
        self.filled = np.count_nonzero(self.vectors, axis=1)
        self.terms = QueryTerms(self.vectors) if self.vectors.dtype == np.int8 else None
        self.term_counts = self.terms.counts if self.terms else self.filled

    def rough_cosines(
        self, rows: np.ndarray, group: _ItemGroup, min_cosines: np.ndarray
    ) -> CandidateBatches:
        """Yield the indices into `rows` that may reach `min_cosines`, with their cosines.

        `rows` must be sorted by ascending term count.
        """
        if self.terms and group.vectors.dtype == np.int8:
            yield from self._by_counting(rows, group, min_cosines)
            return
        for start in range(0, len(rows), _MATMUL_BATCH_SIZE):
            batch = slice(start, start + _MATMUL_BATCH_SIZE)
            cosines = self._by_multiplying(rows[batch], group)
            candidate_idx = np.flatnonzero(cosines.max(axis=1) >= min_cosines[batch])
            yield start + candidate_idx, cosines[candidate_idx]

    def _by_counting(
        self, rows: np.ndarray, group: _ItemGroup, min_cosines: np.ndarray
    ) -> CandidateBatches:
        query_norms = self.lengths[rows]
        item_scales = _inverse_norms(group.lengths)
        min_scaled = np.clip(min_cosines, -2, 2) * query_norms
        min_dots = min_scaled * np.where(min_cosines > 0, group.shortest, group.longest)

        def to_cosines(
            candidate_idx: np.ndarray, dots: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            scaled = dots.astype(np.float32, copy=False)
            scaled *= item_scales
            keep_idx = np.flatnonzero(scaled.max(axis=1) >= min_scaled[candidate_idx])
            candidate_idx = candidate_idx[keep_idx]
            cosines = scaled[keep_idx]
            cosines *= _inverse_norms(query_norms[candidate_idx, None])
            return candidate_idx, cosines

        return starmap(
            to_cosines,
            _coalesce_candidates(
                self._dots(rows, group, min_dots), _SCALING_BATCH_SIZE
            ),
        )

    def _dots(
        self, rows: np.ndarray, group: _ItemGroup, min_dots: np.ndarray
    ) -> CandidateBatches:
        """Yield the indices into `rows` that may reach `min_dots`, with their dot products."""
        max_dots = self.lengths[rows] * group.longest
        term_counts = self.term_counts[rows]
        use_int8 = (term_counts <= self.terms.most) & (
            max_dots <= np.iinfo(np.int8).max
        )
        # int16 sums cost twice as much, so they only pay off for half as many terms.
        use_int16 = ~use_int8 & (2 * term_counts <= self.terms.most)
        for dtype, mask in (np.int8, use_int8), (np.int16, use_int16):
            if len(idx := np.flatnonzero(mask)):
                candidates = self.terms.dots(
                    rows[idx], group.vectors, min_dots[idx], dtype
                )
                for candidate_idx, dots in candidates:
                    yield idx[candidate_idx], dots
        if len(idx := np.flatnonzero(~use_int8 & ~use_int16)):
            candidates = packed_dot_products(
                self.vectors, rows[idx], group.vectors, min_dots[idx], max_dots[idx]
            )
            for candidate_idx, dots in candidates:
                yield idx[candidate_idx], dots

    def _by_multiplying(self, rows: np.ndarray, group: _ItemGroup) -> np.ndarray:
        if self.vectors.dtype == np.int8:
            queries = self.vectors[rows] * _inverse_norms(self.lengths[rows, None])
        else:
            queries = self._directions.take(rows, axis=0)
        dim, num_items = group.by_position.shape
        if (
            num_items < _ITEMS_PER_GROUP
            or self.filled[rows].max() > _MAX_SPARSE_SHARE * dim
        ):
            return queries @ group.by_position
        cosines = np.empty((len(rows), num_items), np.float32)
        for start in range(0, len(rows), _SPARSE_QUERY_BATCH_SIZE):
            batch = slice(start, start + _SPARSE_QUERY_BATCH_SIZE)
            nonzero_dims = np.flatnonzero(queries[batch].any(axis=0))
            np.matmul(
                queries[batch, nonzero_dims],
                group.by_position[nonzero_dims],
                out=cosines[batch],
            )
        return cosines

    @cached_property
    def _directions(self) -> np.ndarray:
        norms = np.where(self.lengths > 0, self.lengths, 1)[:, None]
        return np.divide(
            self.vectors, norms, out=np.empty(self.vectors.shape, np.float32)
        )


class _Ranking:
    """Running top-k items for one metric; `floors` holds each query's minimum score for a hit."""

    def __init__(
        self,
        queries: _QueryBatch,
        metric: str,
        item_key: Sequence[str],
        spaces_overlap: bool,
    ):
        self.queries = queries
        self.metric = metric
        self.item_key = item_key
        self.overlap = spaces_overlap
        self.floors = np.full(len(queries.k), -np.inf)
        self.held, self.settled, self.unsettled = [], 0, 0

    def least_cosines(self, rows: np.ndarray, group: _ItemGroup) -> np.ndarray:
        """Return the minimum approximate cosine a group item needs to reach each query's floor."""
        thresholds = self.floors[rows]
        query_norms = self.queries.lengths[rows]
        with np.errstate(divide="ignore", invalid="ignore"):
            if self.metric == "dot":
                thresholds = thresholds / (
                    query_norms
                    * np.where(thresholds > 0, group.longest, group.shortest)
                )
            elif self.metric == "l2":
                slack = query_norms**2 - thresholds**2
                optimal_norms = np.clip(
                    np.sqrt(np.maximum(slack, 0)), group.shortest, group.longest
                )
                thresholds = (slack + optimal_norms**2) / (
                    2 * query_norms * optimal_norms
                )
        return np.fmax(thresholds, -np.inf) - group.cosine_error

    def offer(
        self,
        rows: np.ndarray,
        group: _ItemGroup,
        cosines: np.ndarray,
        min_cosines: np.ndarray,
    ) -> None:
        """Rescore pairs that reach `min_cosines` exactly, and buffer those that reach the floor."""
        is_candidate = (
            cosines >= np.clip(min_cosines, -2, 2).astype(np.float32)[:, None]
        )
        if self.queries.as_of is not None:
            is_candidate &= group.valid_at(self.queries.as_of[rows])
        num_candidates = np.bitwise_count(np.packbits(is_candidate, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        overflow_idx = np.flatnonzero(
            num_candidates - _CANDIDATE_OVERFLOW_FACTOR > self.queries.k[rows]
        )
        for start in range(0, len(overflow_idx), _FILTER_BATCH_SIZE):
            idx = overflow_idx[start : start + _FILTER_BATCH_SIZE]
            is_candidate[idx] = self._sift(
                rows[idx], group, cosines[idx], is_candidate[idx]
            )
        query_idx, item_idx = np.divmod(
            np.flatnonzero(is_candidate), is_candidate.shape[1]
        )
        rows = rows[query_idx]
        scores = np.empty(len(query_idx))
        for start in range(0, len(scores), _EXACT_SCORE_BATCH_SIZE):
            batch = slice(start, start + _EXACT_SCORE_BATCH_SIZE)
            left = self.queries.vectors[rows[batch]]
            right = group.vectors[item_idx[batch]]
            scores[batch] = exact_scores(left, right, self.metric)
        keep_idx = np.flatnonzero(scores >= self.floors[rows])
        if len(keep_idx):
            keys = {
                name: group.items[name].take(item_idx[keep_idx])
                for name in self.item_key
            }
            self.held.append(
                pa.record_batch(
                    {"query": rows[keep_idx], "score": scores[keep_idx], **keys}
                )
            )
            self.unsettled += len(keep_idx)
        if 2 * self.unsettled > max(self.settled, len(self.floors)):
            self._settle()

    def release(self) -> Iterator[pa.RecordBatch]:
        """Flush the buffered candidates without resetting the score floors."""
        if not self.held:
            return
        self._settle()
        top_k, self.settled = self.held.pop(), 0
        rows = top_k["query"].to_numpy()
        yield pa.record_batch(
            {
                "query": self.queries.names.take(rows).combine_chunks(),
                "k": self.queries.k[rows],
                "metric": pa.repeat(self.metric, len(rows)),
                **{name: top_k[name] for name in ("score", *self.item_key)},
            }
        )

    def _sift(
        self,
        rows: np.ndarray,
        group: _ItemGroup,
        cosines: np.ndarray,
        is_candidate: np.ndarray,
    ) -> np.ndarray:
        """Prune candidates that are guaranteed to rank below k others in the group."""
        query_norms, cosines = self.queries.lengths[rows, None], cosines.astype(
            np.float64
        )
        lower_bounds, upper_bounds = (
            _cosines_to_scores(cosines + error, query_norms, group.lengths, self.metric)
            for error in (-group.cosine_error, group.cosine_error)
        )
        # All items tie for a zero query vector, so rank them by key alone.
        rank_by_key = (query_norms[:, 0] == 0) & (self.metric != "l2")
        lower_bounds[rank_by_key] = upper_bounds[rank_by_key] = -group.items[
            "_place"
        ].to_numpy()
        lower_bounds = np.where(is_candidate, lower_bounds, -np.inf)
        lower_bounds.sort(axis=1)
        thresholds = _tie_lower_bounds(
            lower_bounds[np.arange(len(rows)), -self.queries.k[rows]]
        )
        self.floors[rows] = np.maximum(self.floors[rows], thresholds)
        return is_candidate & (upper_bounds >= thresholds[:, None])

    def _settle(self) -> None:
        """Compact the buffer to each query's top k candidates, and raise its score floor."""
        key_order = ((name, "ascending") for name in self.item_key)
        order = [("query", "ascending"), ("score", "descending"), *key_order]
        ranked = pa.Table.from_batches(self.held).combine_chunks().sort_by(order)
        if self.overlap:
            pair_cols = ranked.select(["query", *self.item_key]).columns
            differs = [
                np.asarray(pc.not_equal(column[1:], column[:-1]))
                for column in pair_cols
            ]
            ranked = ranked.filter(np.append(True, np.any(differs, axis=0)))
        rows = ranked["query"].to_numpy()
        slots_left = self.queries.k[rows] - 1 - positions_within_runs(rows)
        full_rows = rows[slots_left == 0]
        kth_scores = ranked["score"].to_numpy()[slots_left == 0]
        self.floors[full_rows] = np.maximum(
            self.floors[full_rows], _tie_lower_bounds(kth_scores)
        )
        ranked = ranked.filter(slots_left >= 0)
        self.held = [
            pa.record_batch([c.combine_chunks() for c in ranked.columns], ranked.schema)
        ]
        self.settled, self.unsettled = len(ranked), 0


class _Scorer:
    """Scores queries of one dimension against items in their spaces, all metrics in one pass."""

    def __init__(
        self,
        queries: pa.Table,
        item_key: Sequence[str],
        metrics: Sequence[str],
        spaces_overlap: bool,
    ):
        self.queries = _QueryBatch(queries)
        self.rankings = [
            _Ranking(self.queries, metric, item_key, spaces_overlap)
            for metric in metrics
        ]
        term_count_order = np.lexsort((self.queries.filled, self.queries.term_counts))
        spaces = queries["spaces"].take(term_count_order).combine_chunks()
        query_rows = term_count_order[pc.list_parent_indices(spaces).to_numpy()]
        idx_by_space = group_indices_by_value(spaces.flatten().to_numpy())
        self.by_space = {space: query_rows[idx] for space, idx in idx_by_space.items()}

    def search(self, items: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Rank items sorted by `sort_item_batch`, yielding candidates only on buffer overflow."""
        for space, item_idx in group_indices_by_value(
            items["space"].to_numpy()
        ).items():
            query_rows = self.by_space.get(space)
            space_items = items.slice(item_idx[0], len(item_idx))
            for start in (
                ()
                if query_rows is None
                else range(0, len(space_items), _ITEMS_PER_GROUP)
            ):
                group = _ItemGroup(space_items.slice(start, _ITEMS_PER_GROUP))
                timestamps = self.queries.as_of
                rows = (
                    query_rows
                    if timestamps is None
                    else query_rows[group.spans(timestamps[query_rows])]
                )
                yield from self._rank(rows, group)

    def _rank(self, rows: np.ndarray, group: _ItemGroup) -> Iterator[pa.RecordBatch]:
        thresholds = np.array(
            [ranking.least_cosines(rows, group) for ranking in self.rankings]
        )
        candidates = self.queries.rough_cosines(rows, group, thresholds.min(axis=0))
        for query_idx, cosines in _coalesce_candidates(
            candidates, _ROUGH_SCORES_AT_ONCE
        ):
            max_cosines = cosines.max(axis=1)
            for ranking, min_cosines in zip(self.rankings, thresholds[:, query_idx]):
                if len(keep_idx := np.flatnonzero(max_cosines >= min_cosines)):
                    ranking.offer(
                        rows[query_idx[keep_idx]],
                        group,
                        cosines[keep_idx],
                        min_cosines[keep_idx],
                    )
                if ranking.settled > _LONG_SHORTLIST:
                    yield from ranking.release()


def _coalesce_count_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Coalesce unsorted batches of count vectors, and pass all others through.

    Batches with validity periods stay separate so that queries can skip groups by timestamp.
    """

    def flush(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        combined = (
            pa.Table.from_batches(buffer).combine_chunks().to_batches()
            if buffer
            else []
        )
        buffer.clear()
        return combined

    buffer = []
    for batch in batches:
        if "_length" in batch.schema.names:
            yield batch
            continue
        for part in split_and_downcast(batch):
            if "valid_from" in part.schema.names or part["embedding"].type != pa.list_(
                pa.int8()
            ):
                yield part
                continue
            if sum(buffered.nbytes for buffered in buffer) + part.nbytes > _POOL_BYTES:
                yield from flush(buffer)
            buffer.append(part)
    yield from flush(buffer)


def _coalesce_candidates(found: CandidateBatches, size: int) -> CandidateBatches:
    """Concatenate consecutive batches until they reach `size` values, skipping empty ones."""

    def concat(parts: list[tuple]) -> tuple:
        return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))

    parts, num_values = [], 0
    for part in found:
        if len(part[0]):
            parts.append(part)
            num_values += part[1].size
        if num_values >= size:
            parts, num_values = [concat(parts)], 0
            yield parts.pop()
    if parts:
        yield concat(parts)


def _take_rows(table: pa.Table, sorted_idx: np.ndarray) -> pa.Table:
    return table if len(sorted_idx) == len(table) else table.take(sorted_idx)


def _inverse_norms(norms: np.ndarray) -> np.ndarray:
    """Return the factors that scale count vectors to unit length."""
    return (1 / np.maximum(norms, 1)).astype(np.float32)


def _cosines_to_scores(
    cosines: np.ndarray, query_norms: np.ndarray, item_norms: np.ndarray, metric: str
) -> np.ndarray:
    """Convert the cosines and norms of vector pairs to scores for `metric`."""
    if metric == "l2":
        return -np.sqrt(
            np.maximum(
                (query_norms - item_norms) ** 2
                + 2 * query_norms * item_norms * (1 - cosines),
                0,
            )
        )
    return cosines if metric == "cosine" else cosines * query_norms * item_norms


def _tie_lower_bounds(scores: np.ndarray) -> np.ndarray:
    """Return the smallest values that may tie with `scores` after rounding."""
    return scores - _SCORE_STEP - _RELATIVE_ERROR * np.abs(scores)


def _first_k_duplicates(vectors: np.ndarray, scopes: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the first k occurrences of each (vector, scope) pair.

    Later duplicates always lose the tie-break, so they cannot be in the top k.
    """
    row_bytes = np.hstack([vectors.view(np.uint8), scopes.view(np.uint8)])
    _, group_ids = np.unique(
        row_bytes.view(f"V{row_bytes.shape[1]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[positions_within_runs(group_ids[order]) < k])
