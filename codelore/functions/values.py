"""Column helpers for handling invalid numbers and avoiding repeated evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, try_divide, when


def finite(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col_name) < float("inf"), col(col_name))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that downstream filters and projections do not re-evaluate it.

    Catalyst inlines a column's expression into every pushed-down predicate, but does not push
    predicates through the generator that produces the column.
    """
    return explode_outer(array(expr))
