"""Apply per-document functions to columns using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maximum number of rows in a batch materialized as Python objects at once.
_MAX_BATCH_ROWS = 256


def map_rows(
    func: Callable[..., Any], result_type: str, *columns: Column, bulky: bool = False
) -> Column:
    """Apply ``func`` to each row's values in an Arrow UDF. ``func`` returns structs as tuples.

    Integer arrays are passed as NumPy arrays with null elements dropped. UDFs share a Python worker
    where possible. Set ``bulky`` for large results: the UDF then runs in its own worker, yields one
    slice at a time, and is never inlined by the optimizer into each expression that uses it.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_slices(arrays: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
        for start in range(0, len(arrays[0]) or 1, _MAX_BATCH_ROWS):
            values = (
                _to_python_values(array.slice(start, _MAX_BATCH_ROWS))
                for array in arrays
            )
            yield pa.array(list(map(func, *values)), arrow_type)

    def scalar_udf(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(map_slices(arrays))

    def iterator_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map_slices(batch if isinstance(batch, tuple) else (batch,))

    if bulky:
        return arrow_udf(iterator_udf, spark_type).asNondeterministic()(*columns)
    return arrow_udf(scalar_udf, spark_type)(*columns)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty slices of at most ``_MAX_BATCH_ROWS`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_ROWS):
            yield batch.slice(start, _MAX_BATCH_ROWS)


def _to_python_values(array: pa.Array) -> list:
    if pa.types.is_list(array.type) and pa.types.is_integer(array.type.value_type):
        return [
            row.values.drop_null().to_numpy() if row.is_valid else None for row in array
        ]
    return array.to_pylist()
