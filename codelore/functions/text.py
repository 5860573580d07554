"""Column expressions for tokenizing, normalizing and hashing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    lit,
    sequence,
    sha2,
    split,
    transform,
    translate,
    when,
)

# Unicode whitespace plus U+001C to U+001F: the 29 characters that Python's str.split splits on.
_SEPARATOR = r"(?U)[\s\x1C-\x1F]"
_WORD_CHARACTER = r"(?U)[^\s\x1C-\x1F]"

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column | str) -> Column:
    """Split text on whitespace, preserving case and punctuation. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), _SEPARATOR), "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(words(text))


def word_count(text: Column | str) -> Column:
    """Count the words in the text, including duplicates."""
    return F.size(words(text)).cast("long")


def has_words(text: Column | str) -> Column:
    """Return whether the text is neither null nor blank."""
    return coalesce(text, lit("")).rlike(_WORD_CHARACTER)


def word_groups(words_col: str, size: int) -> Column:
    """Split a word array into space-joined chunks of `size` words; the last may be shorter.

    Takes a column name because an expression would be re-evaluated for every chunk.
    """
    starts = sequence(lit(1), F.size(words_col), lit(size))
    chunks = transform(
        starts, lambda start: array_join(F.slice(words_col, start, size), " ")
    )
    return when(F.size(words_col) > 0, chunks).otherwise(array())


def normalize_text(text: Column | str) -> Column:
    """Trim and collapse whitespace and lowercase ASCII letters, so retyped questions match."""
    return translate(array_join(words(text), " "), _ASCII_UPPER, _ASCII_UPPER.lower())


def extract_identifiers(text: Column | str) -> Column:
    """Extract the maximal runs of ASCII letters, digits and underscores, in order."""
    return array_remove(split(coalesce(text, lit("")), r"\W"), "")


def text_hash(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the text, for use as a join key."""
    return sha2(text, 256)
