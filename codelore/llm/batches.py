"""Task-side helpers for slicing Arrow batches to a bounded size and handling ragged arrays."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from codelore.operators.memory import release_freed_memory

# Bytes of text a task processes at once. Its working memory is tens of times larger.
SLICE_BYTES = 2 << 20


class Ragged(NamedTuple):
    """A ragged numeric array, stored as flattened values and the length of each list."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
        return cls(pc.list_flatten(lists).to_numpy(), counts)

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(offsets(self.counts), pa.int32()), self.values
        )

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list using a boolean mask over the flattened values."""
        return Ragged(self.values[mask], np.diff(offsets(mask)[offsets(self.counts)]))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def spans(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `most`. An oversized item gets its own slice."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, most: int = SLICE_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Group whole texts into slices of up to `most` bytes, adding `row_bytes` overhead per text.

    Python workers are reused across tasks, so memory freed by earlier work is released first.
    """
    release_freed_memory()
    return spans(pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes, most)


def text_slices(
    batches: Iterable[pa.RecordBatch], most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so each has up to `most` bytes in its `text` column, or one oversized row."""
    for batch in batches:
        for span in slice_texts_by_bytes(batch["text"], most):
            yield batch[span]


def row_slices(
    batches: Iterable[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to `most` rows or fewer, releasing freed memory like `slice_texts_by_bytes`."""
    release_freed_memory()
    return (
        batch[i : i + most] for batch in batches for i in range(0, len(batch), most)
    )


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each key with an iterator over its batches. The input must be sorted by `key_col`."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key_col].to_numpy(zero_copy_only=False)
            boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield batch[start:stop]

    return groupby(split_by_key(), lambda run: run[key_col][0].as_py())


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values as `(codes, uniques)`, with uniques in order of first appearance."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
