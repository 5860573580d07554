"""Per-row vector validation and arithmetic. Searches use `operators.scoring` for batch scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    sqrt,
    try_divide,
    zip_with,
)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers; never null."""
    infinity = lit(float("inf"))
    # Spark sorts NaN above infinity, and a null element makes array_contains null instead of false.
    valid = (array_max(vector) < infinity) & ~array_contains(
        vector, (-infinity).cast("float")
    )
    return coalesce(valid, lit(False))


def is_zero(vector: Column | str) -> Column:
    """Return whether all elements are zero. Assumes a valid vector."""
    return (array_max(vector) == 0) & (array_min(vector) == 0)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return sqrt(_sum_of_squares(vector))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance in double precision."""
    return _sum_of_squares(zip_with(left, right, lambda a, b: a.cast("double") - b))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Compute cosine similarity rounded to 6 decimal places; 0 if either vector is all zeros."""
    similarity = try_divide(dot(left, right), norm(left) * norm(right))
    return F.round(coalesce(similarity, lit(0.0)), 6)


def _sum_of_squares(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
