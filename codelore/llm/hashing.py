"""Vectorized 64-bit hashing of words and shingles over the raw bytes of an Arrow column."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from codelore.llm.batches import Ragged, offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Words up to this length are hashed in vectorized 8-byte chunks; longer words individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    return bits ^ (bits >> 31)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and byte offsets of `texts`, which must have no nulls."""
    text_offsets = offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(
            pa.concat_arrays([texts]).buffers()[2], np.uint8, text_offsets[-1]
        ),
        text_offsets,
    )


def word_hashes(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and hash its words, lowercasing ASCII letters only."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    # Space padding terminates each text's last word and keeps 8-byte reads in bounds.
    data, text_offsets = text_bytes(
        pc.binary_join_element_wise(lowercased, "", " " * 8)
    )
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    def read_chunk(word_indices: np.ndarray | slice, byte_offset: int) -> np.ndarray:
        masks = _PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offset, 8)]
        return uint64_view[starts[word_indices] + byte_offset] & masks

    hashes = mix64(
        lengths.astype(np.uint64) * _GOLDEN_GAMMA ^ read_chunk(slice(None), 0)
    )
    remaining = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[remaining] = mix64(
            hashes[remaining] ^ read_chunk(remaining, byte_offset)
        )
        remaining = remaining[lengths[remaining] > byte_offset + 8]
    for i in remaining:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return Ragged(hashes, np.diff(np.searchsorted(starts, text_offsets)))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct word shingles as sorted hashes in [0, 2**63).

    A text with fewer than `shingle_words` words yields one shingle containing all of them. A text
    with no words yields none.
    """
    words = word_hashes(texts)
    starts = offsets(words.counts + shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.values
    factors = mix64(np.arange(shingle_words)) | 1
    window_sums = sum(
        padded[n : n + starts[-1]] * factor for n, factor in enumerate(factors)
    )
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    hashes = (mix64(window_sums[concat_ranges(starts[:-1], counts)]) >> 1).view(
        np.int64
    )
    set_offsets = offsets(counts)
    for text_hashes in np.split(hashes, set_offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = np.diff(hashes, prepend=-1) != 0
    is_first_occurrence[set_offsets[:-1][counts > 0]] = True
    return Ragged(hashes, counts).where(is_first_occurrence)
