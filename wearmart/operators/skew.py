"""Skew-aware joins and group aggregates.

A fitting centre, a device flooding events or a shared address can account for a third of a table.
These *hot* keys are detected by sampling, and their rows are processed separately. The sample only
selects the execution path; every row takes one of the two paths, so results never depend on it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct
from pyspark.sql.types import StringType

from wearmart.functions.predicates import isin_null_safe, isin_longs
from wearmart.session import estimate_size_bytes, can_broadcast, get_shuffle_partitions

# Session config: a key with fewer rows than this is never worth splitting.
HOT_KEY_MIN_ROWS_CONF = "spark.wearmart.hotKeyMinRows"
_DEFAULT_MIN_ROWS = 50_000

# The sample is sized to include about this many rows of the smallest hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 500

# Skip sampling if the input is smaller than this many bytes times the hot-key row threshold.
_SMALL_ROW_BYTES = 4

_MIN_SKEW_THRESHOLD = 100


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the configured row count that a key must exceed to be considered hot."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS_CONF, str(_DEFAULT_MIN_ROWS)))


def compute_skew_threshold(rows: DataFrame) -> int:
    """Return a hot-key threshold of a quarter of the average rows per shuffle partition.

    Splitting keys above this size stops several nearly hot keys from overloading one partition.
    Triggers a count, so ``rows`` should be materialized.
    """
    return max(
        _MIN_SKEW_THRESHOLD,
        rows.count() // (4 * get_shuffle_partitions(rows.sparkSession)),
    )


def hot_key_filter(
    rows: DataFrame, keys: Sequence[str], crowd: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys, or ``None`` if there are none.

    A hot key has more rows than the average shuffle partition, so there are fewer hot keys than
    partitions, and one row per hot key is always small enough to broadcast. If ``crowd`` is set to
    a threshold from :func:`compute_skew_threshold`, every key above it is hot, which allows up to
    four times as many.
    """
    min_rows = crowd or get_hot_key_min_rows(rows.sparkSession)
    if estimate_size_bytes(rows) < _SMALL_ROW_BYTES * min_rows:
        return None

    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    # Match a single string key by value to allow predicate pushdown. Match other keys by hash.
    is_string_key = [rows.schema[key].dataType for key in keys] == [StringType()]
    key_sql = f"`{keys[0]}`" if is_string_key else f"xxhash64(`{'`, `'.join(keys)}`)"
    counts = rows.sample(fraction, seed=0).groupBy(expr(key_sql).alias("key")).count()
    rows_per_task = counts.agg(F.sum("count")).scalar() / get_shuffle_partitions(
        rows.sparkSession
    )
    hot_counts = counts.filter(col("count") > min_rows * fraction)
    hot_counts = (
        hot_counts if crowd else hot_counts.filter(col("count") > rows_per_task)
    )
    if not (hot_keys := [key for key, _ in hot_counts.collect()]):
        return None
    return (
        isin_null_safe(expr(key_sql), hot_keys)
        if is_string_key
        else isin_longs(key_sql, hot_keys)
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table that has at most one row per join key.

    Spark broadcasts a small lookup table automatically. For a large one, only the entries for hot
    keys are broadcast, so hot-key rows still avoid a shuffle. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    # Equal values of different types hash differently and would take different join paths.
    if any(rows.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(f"{keys} must have the same types on both sides")
    is_hot = None if can_broadcast(lookup_df) else hot_key_filter(rows, keys)
    if is_hot is None:
        return rows.join(lookup_df, keys, how)
    hot_df = rows.filter(is_hot).join(broadcast(lookup_df.filter(is_hot)), keys, how)
    return rows.filter(~is_hot).join(lookup_df, keys, how).unionByName(hot_df)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    crowd: int | None = None,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to every row. Key comparison is null-safe."""
    window = Window.partitionBy(*keys)
    is_hot = hot_key_filter(rows, keys, crowd)
    if is_hot is None:
        return totals_by_window(rows, window, aggregates)
    hot_df = totals_by_broadcast(rows.filter(is_hot), keys, aggregates)
    return totals_by_window(rows.filter(~is_hot), window, aggregates).unionByName(
        hot_df
    )


def totals_by_window(
    df: DataFrame, window: WindowSpec, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates using a window. Each group must fit in a single task."""
    return df.withColumns({name: agg.over(window) for name, agg in aggregates.items()})


def totals_by_broadcast(
    hot_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates using a broadcast join, which avoids shuffling hot-key rows."""
    keyed_df = hot_df.withColumn("_group", struct(*keys))
    totals = keyed_df.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return keyed_df.join(broadcast(totals), "_group").drop("_group")
