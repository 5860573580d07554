"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level stores the listed keys, the second stores the first level's false positives, the
third stores the listed keys that pass the second, and so on until a level has no false positives
(Larisch et al., IEEE S&P 2017). A key is listed if the first level to reject it stores unlisted
keys. Building uses only DataFrame functions, and a lookup is a column expression with no join.
"""

import json
import math
import struct
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    forall,
    from_json,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from codelore.llm.bitmaps import collect_bitmap
from codelore.operators.materialize import measure_staged
from codelore.session import limit

# Each level targets a false positive rate of at most 1 in this many, to keep the cascade shallow.
_MIN_REJECTION = 32
_MAX_HASHES = 12


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter whose hash functions are seeded by its `depth` in the cascade."""

    depth: int
    n_hashes: int
    bits: bytes

    def passes(self, key: Column) -> Column:
        # A JSON literal is sent to the JVM in one call and constant-folded into an array.
        longs = struct.unpack(f"<{len(self.bits) // 8}q", self.bits)
        words = from_json(lit(json.dumps(longs)), "array<long>")

        def is_set(seed: Column) -> Column:
            position = _bit_position(key, self.depth, seed, len(self.bits))
            word = get(words, shiftright(position, 6).cast("int"))
            return getbit(word, (position % 64).cast("int")) == 1

        return forall(sequence(lit(1), lit(self.n_hashes)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters in which the levels at even depths store listed keys."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Return whether a key is listed. Keys outside the universe may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade of the `listed` keys that is exact for all keys in `universe`.

    Both inputs have one column; duplicates are allowed and nulls are ignored. The universe is
    scanned twice, and only the few keys that pass the first level are shuffled. Size scales with
    the listed key count and log(universe size); exceeding `broadcastBytes` raises ValueError.
    """
    listed, universe = (keys.toDF("key").dropna() for keys in (listed, universe))
    key, is_listed = col("key"), col("listed")
    budget = limit(listed.sparkSession, "broadcastBytes")
    members = measure_staged(listed.distinct())
    if not members.rows:
        return BloomCascade(())
    universe_size = universe.agg(approx_count_distinct(key)).first()[0]
    levels = [_build_level(members.df, members.rows, universe_size, 0, budget)]

    candidates = universe.where(levels[0].passes(key)).withColumn("listed", lit(False))
    flagged = candidates.union(members.df.withColumn("listed", lit(True)))
    unlisted = (
        flagged.groupBy(key).agg(F.max(is_listed).alias("listed")).where(~is_listed)
    )
    false_pos = measure_staged(unlisted.select(key))
    while false_pos.rows:
        budget -= len(levels[-1].bits)
        levels.append(
            _build_level(
                false_pos.df, false_pos.rows, members.rows, len(levels), budget
            )
        )
        members, false_pos = false_pos, measure_staged(
            members.df.where(levels[-1].passes(key))
        )
    return BloomCascade(tuple(levels))


def _build_level(
    df: DataFrame, n_keys: int, n_probes: int, depth: int, budget: int
) -> BloomLevel:
    """Build a level sized for at most `n_keys` expected false positives in `n_probes` lookups."""
    optimal_hashes = math.log2(max(n_probes / n_keys, _MIN_REJECTION))
    n_hashes = min(math.ceil(optimal_hashes), _MAX_HASHES)
    bits_per_key = -n_hashes / math.log1p(-(2 ** (-optimal_hashes / n_hashes)))
    n_bytes = 8 * math.ceil(n_keys * bits_per_key / 64)
    if n_bytes > budget:
        raise ValueError(
            "the cascade exceeds spark.codelore.broadcastBytes; raise that setting"
        )
    seeded = df.withColumn("seed", explode(sequence(lit(1), lit(n_hashes))))
    position = _bit_position(col("key"), depth, col("seed"), n_bytes)
    return BloomLevel(depth, n_hashes, collect_bitmap(seeded, position, n_bytes))


def _bit_position(key: Column, depth: int, seed: Column, n_bytes: int) -> Column:
    return pmod(xxhash64(lit(depth), seed, key), lit(8 * n_bytes))
