"""Reusable filter predicates."""

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def isin_longs(sql_expr: str, values: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate over 64-bit integers; false if ``values`` is empty.

    ``Column.isin`` would send thousands of values to the JVM one call at a time.
    """
    in_list = ", ".join(f"{value:d}L" for value in sorted(set(values)))
    return expr(f"{sql_expr} IN ({in_list})") if in_list else lit(False)


def isin_null_safe(column: Column, values: Collection[str | None]) -> Column:
    """Test membership in ``values``, which may include null. The result is never null."""
    matches_non_null = column.isNotNull() & column.isin(
        [value for value in values if value is not None]
    )
    return matches_non_null | column.isNull() if None in values else matches_non_null


def is_finite(value: Column) -> Column:
    """Return true where the value is not null, NaN or infinite."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)
