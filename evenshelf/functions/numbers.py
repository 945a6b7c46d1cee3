"""Small numeric expressions shared by many operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, rint


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer arithmetic, rounding down."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using exact integer arithmetic, rounding up."""
    return floor_div(dividend, divisor) + (dividend % divisor > 0).cast("long")


def desc_rounded(col_name: str, decimals: int) -> Column:
    """Return a descending sort expression on the column rounded to ``decimals`` places.

    Logarithms and parallel sums differ in their low-order bits across machines. Ranking on the
    rounded value lets an explicit tie-breaker set the order instead of floating-point noise.
    """
    return (rint(col(col_name) * 10.0**decimals) + 0.0).desc()
