"""Helpers for reusing an expensive expression while evaluating it only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is reused in array lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand the fields of a computed struct into columns.

    Unlike ``struct_col.*``, this blocks predicate pushdown on those fields, which would otherwise
    re-evaluate the struct in downstream filters.
    """
    return inline(array(struct_col))
