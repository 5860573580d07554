"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    exists,
    forall,
    lit,
    lpad,
    regexp_count,
    translate,
    unhex,
    xxhash64,
)

_WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace; 0 for null text."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("long")


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash of a text or vector, for use as a join key."""
    halves = (lpad(F.hex(xxhash64(lit(seed), value)), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `crc32(doc_id as string) % n_folds` equals `fold`; false for a null ID."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_finite_nonzero(vector: Column | str) -> Column:
    """Return whether all elements of a vector are finite and at least one is nonzero."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))
