"""Shuffle rows deterministically into shards of equal row count, using only built-in functions.

Rows are numbered in key order, shuffled by a Feistel permutation of those numbers and assigned to
shards round-robin. A row's shard and slot therefore depend only on its row number, the row count
and the seed, regardless of how the input is partitioned.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from wearmart.llm.corpus import pack_rows, unpack_rows
from wearmart.llm.expressions import long_array, integer_divide
from wearmart.llm.permutation import permute
from wearmart.scratch import materialize

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row. Every row gets a unique slot, even with a null or
    duplicate key: ties are broken by row content, and identical rows are interchangeable.
    Duplicate texts get no special handling, so they are spread across shards.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    numbered, row_count = _add_row_numbers(df, key)
    shuffled = numbered.withColumn(
        "position", shuffled_position(col("number"), row_count, seed)
    )
    position = col("position")
    return unpack_rows(
        shuffled,
        shard=(position % shards).cast("int"),
        slot=integer_divide(position, shards),
    )


def shuffled_position(row_number: Column, row_count: int, seed: int = 0) -> Column:
    """Return a row's shuffled position among ``row_count`` rows, i.e. ``slot * shards + shard``."""
    return permute(row_number, row_count, lit(seed).cast("long"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order.

    A large shard is split across multiple tasks.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _add_row_numbers(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the packed rows with their ``number`` in key order, and the total row count.

    Each task numbers one range partition. Only per-partition counts are collected to the driver.
    """
    keyed = pack_rows(df, key=col(key)).withColumns(
        # The source partition ID lets even identical rows spread across range partitions.
        {"content": xxhash64(col("row").cast("string")), "origin": spark_partition_id()}
    )
    sort_columns = ["key", "content"]
    partitioned = keyed.repartitionByRange(
        *sort_columns, "origin"
    ).sortWithinPartitions(sort_columns)
    row_id = monotonically_increasing_id().alias("serial")
    # Materialize so that counts and row numbers come from the same partitions, even after retries.
    materialized = materialize(partitioned.select("row", row_id), "rows")
    partition_id = shiftright("serial", _ROW_INDEX_BITS)
    row_index = col("serial") % (1 << _ROW_INDEX_BITS)
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    row_number = long_array(offsets)[partition_id.cast("int")] + row_index
    return materialized.select("row", row_number.alias("number")), offsets[-1]
