"""Bounded-size bitmaps and Bloom filters built from DataFrames."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    explode,
    floor,
    shiftrightunsigned,
)

# Page size of Spark's bitmap aggregate.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES

_FILTER_BITS_PER_HASH = 32
# Caps the Bloom filter at 2**22 64-bit words (32 MB).
_MAX_FILTER_ADDRESS_BITS = 22
# A hash's top bits select a filter word; the six bits at each of these shifts select a bit in it.
_HASH_BIT_SHIFTS = (24, 30)


def collect_bitmap(df: DataFrame, position: Column, n_bytes: int) -> bytes:
    """Collect a bitmap of `n_bytes` with each row's `position` set, least significant bit first."""
    bit = col("bit")
    pages = (
        df.select(position.alias("bit"))
        .groupBy(floor(bit / _PAGE_BITS))
        .agg(bitmap_construct_agg(bit % _PAGE_BITS))
    )
    bitmap = bytearray(n_bytes + _PAGE_BYTES)
    for page, content in pages.collect():
        bitmap[page * _PAGE_BYTES : (page + 1) * _PAGE_BYTES] = content
    return bytes(bitmap[:n_bytes])


class Sieve(NamedTuple):
    """A Bloom filter over a table's 64-bit hashes, used to drop definite misses before a shuffle.

    Hashes that pass may be false positives and still need an exact lookup. A table too large for
    the filter therefore increases shuffle volume but does not change the result.
    """

    words: np.ndarray
    shift: int

    @classmethod
    def of(cls, df: DataFrame, hash_col: str, expected_rows: int) -> "Sieve":
        target_words = expected_rows * _FILTER_BITS_PER_HASH // 64 + 1
        address_bits = min(target_words.bit_length(), _MAX_FILTER_ADDRESS_BITS)
        word = shiftrightunsigned(hash_col, 64 - address_bits)
        positions = (
            word * 64 + shiftrightunsigned(hash_col, s) % 64 for s in _HASH_BIT_SHIFTS
        )
        bitmap = collect_bitmap(df, explode(array(*positions)), 8 << address_bits)
        return cls(np.frombuffer(bitmap, "<u8"), 64 - address_bits)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.uint64)
        words = self.words[(hashes >> self.shift).view(np.int64)]
        first_probe, second_probe = (
            words >> (hashes >> s & 63) for s in _HASH_BIT_SHIFTS
        )
        return (first_probe & second_probe & 1).astype(bool)
