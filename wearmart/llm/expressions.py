"""Helpers for building column expressions over arrays."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    expr,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark would re-evaluate it at every use."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def long_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers, sent to the JVM in a single call."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<long>"
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    Each pass doubles the range an element covers, so the scan takes O(n log n) steps.
    Appending to a result array would take O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(get_levels(array), array, scan_step))
