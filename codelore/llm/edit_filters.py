"""Vectorized probing of single-character edits against Bloom filters of a vocabulary.

The vocabulary is sharded by word length, with one blocked Bloom filter per shard (Putze et al.,
WEA 2007), so a word's edits probe only two filters and each probe reads one cache line. The filters
are concatenated into one block array, which is sent to tasks one bounded block range at a time.

A word's hash is based on a sum over its characters, so the hash of any edit can be derived in
constant time. Edited strings are therefore never materialized, regardless of word length.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftright,
)

from codelore.llm.batches import offsets, slice_texts_by_bytes
from codelore.llm.hashing import mix64
from codelore.operators.matrices import group_indices_by_value

# Number of 64-bit lanes per block. Each word sets one bit per lane.
_LANES = 8
BLOCK_BYTES = 8 * _LANES
# Gives 16 bits per word, for a false positive rate of about 0.1%.
_WORDS_PER_BLOCK = 32
# Words of this length or longer share the last filter.
_LAST_SHARD = 64
_LETTERS_PER_BATCH = 1 << 16


class Layout(NamedTuple):
    """The starting block offset of each shard's filter, followed by the final end offset."""

    starts: np.ndarray

    @classmethod
    def for_words(cls, counts_by_shard: Mapping[int, int]) -> "Layout":
        word_counts = np.array(
            [counts_by_shard.get(shard, 0) for shard in range(_LAST_SHARD + 1)]
        )
        return cls(offsets(-(-word_counts // _WORDS_PER_BLOCK)))

    def stretches(self, max_blocks: int) -> list[range]:
        """Split the blocks into ranges of up to `max_blocks`, always returning at least one."""
        blocks = range(self.starts[-1])
        return [
            blocks[n : n + max_blocks] for n in range(0, len(blocks) or 1, max_blocks)
        ]

    def blocks_of(self, length: int) -> range:
        """Return the block range of the filter for words of the given length."""
        shard = min(length, _LAST_SHARD)
        return range(*self.starts[shard : shard + 2].tolist())

    def shards_in(self, blocks: range) -> list[int]:
        """Return the shards that overlap a block range."""
        return [
            n
            for n in range(_LAST_SHARD + 1)
            if _ranges_overlap(self.blocks_of(n), blocks)
        ]


class Filters(NamedTuple):
    """The Bloom filter bits for one contiguous block range, `stretch`."""

    layout: Layout
    stretch: range
    lanes: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, layout: Layout, blocks: range) -> "Filters":
        """Populate a block range from each word's `shard` and `hash`. Only blocks are shuffled."""
        starts = lit(layout.starts.tolist())
        shard = col("shard")
        hashed = col("hash")
        block = (
            starts[shard]
            + pmod(hashed, starts[shard + 1] - starts[shard])
            - blocks.start
        )
        bit_masks = (
            call_function(
                "shiftleft",
                lit(1).cast("long"),
                _lane_bit_index(hashed, lane).cast("int"),
            )
            for lane in range(_LANES)
        )
        block_table = (
            vocabulary.where(shard.isin(layout.shards_in(blocks)))
            .withColumn("block", block)
            .where(col("block").between(0, len(blocks) - 1))
            .groupBy("block")
            .agg(*map(bit_or, bit_masks))
            .toArrow()
        )
        lanes = np.zeros((len(blocks), _LANES), np.int64)
        for lane, column in enumerate(block_table.columns[1:]):
            lanes[block_table["block"].to_numpy(), lane] = column.to_numpy()
        return cls(layout, blocks, lanes)

    def covers(self, length: int) -> bool:
        """Return whether this block range overlaps the filter for words of the given length."""
        return _ranges_overlap(self.layout.blocks_of(length), self.stretch)

    def passing(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return indices of hashes that map to this block range and pass the `length` filter."""
        shard_blocks = self.layout.blocks_of(length)
        blocks = hashes % len(shard_blocks) + (shard_blocks.start - self.stretch.start)
        hits = np.flatnonzero((blocks >= 0) & (blocks < len(self.stretch)))
        for lane in range(_LANES):
            bits = self.lanes[blocks[hits], lane] >> (
                hashes[hits] >> _lane_bit_offset(lane) & 63
            )
            hits = hits[(bits & 1).astype(bool)]
        return hits


def shard_for_length(length: Column) -> Column:
    """Return the shard index for words of the given length."""
    return least(length, lit(_LAST_SHARD))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute the 64-bit hash of each word. Words must not be null or empty."""
    hashes = np.empty(len(words), np.int64)
    for rows, chars in _code_points_by_length(words):
        hashes[rows] = _finished(mix64(chars) @ _position_multipliers(chars.shape[1]))
    return hashes


def generate_candidate_edits(
    words: pa.Array, alphabet: np.ndarray, filters: Filters
) -> Iterator[pa.RecordBatch]:
    """Yield the word `hash`, `edit` hash and 1-based position (`place`) of edits passing `filters`.

    Only deletions and substitutions with a higher code point from `alphabet` are generated. The
    other edits are their inverses, so each pair at edit distance 1 is found from one side.
    """
    for _, chars in _code_points_by_length(words):
        length, char_hashes = chars.shape[1], mix64(chars)
        weights = _position_multipliers(length)
        sums = char_hashes @ weights
        edits_by_length = {
            length - 1: _generate_deletions(chars, char_hashes, weights),
            length: _generate_substitutions(
                chars, sums[:, None] - char_hashes * weights, weights, alphabet
            ),
        }
        for new_length in filter(filters.covers, edits_by_length):
            candidates = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for flat_indices, edited_sums in edits_by_length[new_length]:
                hashes = _finished(edited_sums)
                hits = filters.passing(hashes, new_length)
                candidates.append((flat_indices[hits], hashes[hits]))
            flat_indices, hashes = map(np.concatenate, zip(*candidates))
            rows, cols = np.divmod(flat_indices, length)
            pos = (cols + 1).astype(np.int32)
            yield pa.record_batch(
                {"hash": _finished(sums[rows]), "edit": hashes, "place": pos}
            )


def _generate_deletions(
    chars: np.ndarray, char_hashes: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat indices and hash sums for deleting the first of each run of equal characters."""
    sums = np.zeros_like(char_hashes)
    sums[:, 1:] = np.cumsum(char_hashes[:, :-1] * weights[:-1], axis=1)
    sums[:, :-1] += np.cumsum((char_hashes[:, 1:] * weights[:-1])[:, ::-1], axis=1)[
        :, ::-1
    ]
    flat_indices = np.flatnonzero(np.diff(chars, axis=1, prepend=-1))
    yield flat_indices, sums.ravel()[flat_indices]


def _generate_substitutions(
    chars: np.ndarray,
    sums_without_char: np.ndarray,
    weights: np.ndarray,
    alphabet: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flat indices and hash sums for substituting each alphabet character for lower ones."""
    for char, char_hash in zip(alphabet, mix64(alphabet)):
        flat_indices = np.flatnonzero(chars < char)
        yield flat_indices, (sums_without_char + char_hash * weights).ravel()[
            flat_indices
        ]


def _code_points_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a code point matrix for each batch of equal-length words."""
    for length, rows in group_indices_by_value(
        pc.utf8_length(words).to_numpy()
    ).items():
        group = words.take(rows)
        for span in slice_texts_by_bytes(group, _LETTERS_PER_BATCH, row_bytes=0):
            encoded = "".join(group[span].to_numpy(zero_copy_only=False)).encode(
                "utf-32-le"
            )
            yield rows[span], np.frombuffer(encoded, "<i4").reshape(-1, length)


def _position_multipliers(length: int) -> np.ndarray:
    return mix64(~np.arange(length)) | 1


def _finished(sums: np.ndarray) -> np.ndarray:
    return mix64(sums).view(np.int64)


def _lane_bit_offset(lane: int) -> int:
    """Return the offset of the six hash bits that select a bit in the given lane."""
    return 58 - 6 * lane


def _lane_bit_index(hashed: Column, lane: int) -> Column:
    return shiftright(hashed, _lane_bit_offset(lane)).bitwiseAND(63)


def _ranges_overlap(left: range, right: range) -> bool:
    return max(left.start, right.start) < min(left.stop, right.stop)
