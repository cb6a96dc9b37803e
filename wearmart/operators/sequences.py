"""Skew-aware ordered window functions that split each hot key across multiple tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wearmart.functions.metrics import latest_non_null
from wearmart.operators.skew import (
    hot_key_filter,
    totals_by_broadcast,
    totals_by_window,
)
from wearmart.scratch import materialize
from wearmart.session import estimate_size_bytes, estimate_partition_count


@dataclass(frozen=True)
class SkewAwareWindow:
    """An ordered window, partitioned by key, that handles data skew.

    Non-hot keys use standard window functions, which share one shuffle. Rows of a hot key are
    range-partitioned into consecutive slices. Each slice is windowed independently and then
    combined with the prefix aggregate of the preceding slices. There is at most one slice per
    shuffle partition plus one per hot key, so the prefix aggregates are always safe to broadcast.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    sliced: DataFrame | None = None
    # Target partition count for the slices; None once a window has repartitioned them.
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        hot_among: DataFrame | None = None,
    ) -> Self:
        """Create a window partitioned by ``keys``, or a global window if there are no keys.

        ``order`` must be unique within each key. If only a subset of the rows can make a key
        hot, pass it as ``hot_among`` to avoid computing the rest just for sampling.
        """
        sample_source = df if hot_among is None else hot_among
        is_hot = hot_key_filter(sample_source, keys) if keys else lit(True)
        if is_hot is None:
            return cls(keys, order, df)
        num_partitions = estimate_partition_count(
            df.sparkSession, estimate_size_bytes(df)
        )
        hot_df = df.filter(is_hot).repartitionByRange(num_partitions, *keys, *order)
        # Range bounds are resampled on every evaluation, so materialize to keep the slices stable.
        sliced = materialize(
            hot_df.withColumn("_slice", spark_partition_id()), "slices"
        )
        return cls(keys, order, df.filter(~is_hot), sliced, num_partitions)

    @property
    def rows(self) -> DataFrame:
        """All rows with the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_slice"))

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each key."""
        return self.running_sum(**{name: lit(1)})

    def running_sum(self, **values: Column) -> Self:
        """Add cumulative sums of non-null values within each key, including the current row."""
        return self._scan(
            values,
            fold=F.sum,
            last_row=Window.currentRow,
            of_slice=F.sum,
            combine=lambda local_sum, prefix_sum: local_sum
            + coalesce(prefix_sum, lit(0)),
        )

    def last_before(self, **values: Column) -> Self:
        """Add the last non-null value from the preceding rows of the same key.

        The sort order must be given as column names, all ascending.
        """
        return self._scan(
            values,
            fold=lambda value: last(value, ignorenulls=True),
            last_row=-1,
            of_slice=lambda value: latest_non_null(value, self.order),
            combine=coalesce,
        )

    def totals(self, **aggregates: Column) -> Self:
        """Add aggregates over all rows of each key."""
        # Keeping the order lets this window share its sort with the others.
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ordinary = totals_by_window(self.ordinary, full_window, aggregates)
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        sliced = totals_by_broadcast(self.sliced, self.keys, aggregates)
        return replace(self, ordinary=ordinary, sliced=sliced)

    def _scan(
        self,
        values: Mapping[str, Column],
        fold: Callable[[Column], Column],
        last_row: int,
        of_slice: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Apply ``fold`` from each key's first row to offset ``last_row`` from the current row.

        ``of_slice`` aggregates a whole slice, and ``combine`` merges a row's running aggregate
        within its slice with the prefix aggregate of the preceding slices.
        """

        def running_agg(value: Column, *partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return fold(value).over(
                window.rowsBetween(Window.unboundedPreceding, last_row)
            )

        ordinary = self.ordinary.withColumns(
            {name: running_agg(value, *self.keys) for name, value in values.items()}
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_keys = [*self.keys, "_slice"]
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = [
            fold(col(name)).over(prefix_window).alias(name) for name in values
        ]
        prefix_df = (
            self.sliced.groupBy(*slice_keys)
            .agg(*(of_slice(value).alias(name) for name, value in values.items()))
            .select(
                struct(*slice_keys).alias("_part"),
                struct(*prefix_cols).alias("_carried"),
            )
        )
        # Hash partitioning would put several slices in some partitions and leave others empty.
        hot_df = (
            self.sliced.repartitionById(self.tasks, "_slice")
            if self.tasks
            else self.sliced
        )
        sliced = (
            hot_df.withColumns(
                {
                    name: running_agg(value, *slice_keys)
                    for name, value in values.items()
                }
            )
            .withColumn("_part", struct(*slice_keys))
            .join(broadcast(prefix_df), "_part")
            .withColumns(
                {name: combine(col(name), col("_carried")[name]) for name in values}
            )
            .drop("_part", "_carried")
        )
        return replace(self, ordinary=ordinary, sliced=sliced, tasks=None)


def exact_quantile(column: str, numerator: int, denominator: int) -> Column:
    """Aggregate to an exact quantile: the value at rank ceiling(size * numerator / denominator).

    Requires the ``rank`` and ``size`` columns added by :func:`rank_within_key`.
    """
    rank_offset = col("rank") * denominator - col("size") * numerator
    return F.max(when((rank_offset >= 0) & (rank_offset < denominator), col(column)))


def rank_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_among: DataFrame | None = None,
) -> SkewAwareWindow:
    """Add each row's ``rank`` within its key and the key's row count as ``size``."""
    return (
        SkewAwareWindow.of(df, keys, order, hot_among)
        .totals(size=count("*"))
        .numbered("rank")
    )
