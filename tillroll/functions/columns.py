"""Small general-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however many downstream filters use it.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection.
    Spark cannot push a filter below the generator that produces the column.
    """
    return F.explode(F.array(expr))


def is_finite(number: Column) -> Column:
    """Return whether a number is finite: false for NaN and infinities, null for null input."""
    return F.abs(number) < float("inf")
