"""A keyed permutation of an integer range of any size, as a column expression.

Uses a Feistel network over a grid just large enough for the range, with cycle walking for the
few out-of-range values (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wearmart.llm.expressions import let, integer_divide

_NUM_ROUNDS = 6


def permute(index: Column, size: int, key: Column) -> Column:
    """Map ``index`` to its position in the permutation of ``0 .. size - 1`` selected by ``key``."""
    num_rows, num_cols = _grid_dimensions(size)

    def feistel_round(value: Column, round_num: Column) -> Column:
        left = integer_divide(value, num_cols)
        right = value % num_cols
        return (
            right * num_rows
            + (left + pmod(xxhash64(key, round_num, right), lit(num_rows))) % num_rows
        )

    def encrypt(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_NUM_ROUNDS)), value, feistel_round)

    def cycle_walk_step(value: Column, _: Column) -> Column:
        return when(value < size, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        # Cycle walking never revisits an out-of-range value, so their count bounds the number of steps.
        steps = array_repeat(value, num_rows * num_cols - size)
        return when(value < size, value).otherwise(
            aggregate(steps, value, cycle_walk_step)
        )

    return let(encrypt(index.cast("long")), cycle_walk)


def _grid_dimensions(size: int) -> tuple[int, int]:
    """Return near-square dimensions whose product exceeds ``size`` by less than ``sqrt(size)``."""
    num_rows = math.isqrt(max(size, 1) - 1) + 1
    return num_rows, -(-max(size, 1) // num_rows)
