"""Streaming event-time window aggregations. Each window is emitted once, when it closes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    window,
)

from wearmart.functions.metrics import ERROR, LOW_BATTERY_THRESHOLD, usage_metrics
from wearmart.functions.time import micros_between, time_literal
from wearmart.operators.enrich import with_country
from wearmart.operators.rollup import with_period_end
from wearmart.periods import EPOCH
from wearmart.schemas import HOURLY_USAGE, DEVICE_KEY

# Watermark delay: how long a window accepts late events, relative to the latest event time seen.
DEFAULT_LATENESS = "2 hours"

# Watermarks require instants and treat any before 1970 as late from the start. Reset clocks can
# produce such timestamps, so event time is shifted forward by exactly 2,000 years. As a result,
# query progress reports show 4024 for 2024.
_EVENT_TIME_OFFSET_MICROS = timedelta(days=5 * 146_097) // timedelta(microseconds=1)


def aggregate_closed_hours(
    events_df: DataFrame,
    lateness: str = DEFAULT_LATENESS,
    low_battery_threshold: int = LOW_BATTERY_THRESHOLD,
) -> DataFrame:
    """Aggregate hourly usage. State is kept only for open windows; events for closed ones are dropped."""
    return (
        _aggregate_device_windows(
            events_df, "1 hour", lateness, usage_metrics(low_battery_threshold)
        )
        .withColumn("period_start", _to_wall_clock_time(col("window.start")))
        .transform(with_period_end)
        .select(HOURLY_USAGE.names)
    )


def sliding_error_counts(
    events_df: DataFrame, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Count events and errors per device key over one-hour windows that slide every 15 minutes.

    Events are pre-aggregated into 15-minute tumbling windows. Only those counts are expanded into
    the four overlapping windows, so high-volume devices do not skew that step.
    """
    count_exprs = [
        count("*").alias("event_count"),
        count_if(col("event_type") == ERROR).alias("errors_count"),
    ]
    return (
        _aggregate_device_windows(events_df, "15 minutes", lateness, count_exprs)
        .groupBy(window("window", "1 hour", "15 minutes").alias("hour"), *DEVICE_KEY)
        .agg(*_count_aggregates())
        .withColumn("window_start", _to_wall_clock_time(col("hour.start")))
        .withColumn("window_end", _to_wall_clock_time(col("hour.end")))
        .drop("hour")
    )


def error_rates_by_country(counts_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Sum the per-device counts of complete windows by country and compute the error rate."""
    return (
        with_country(counts_df, customers_df)
        .groupBy("window_start", "window_end", "country")
        .agg(*_count_aggregates())
        .withColumn("error_rate", col("errors_count") / col("event_count"))
    )


def _count_aggregates() -> list[Column]:
    return [
        F.sum(col_name).alias(col_name) for col_name in ("event_count", "errors_count")
    ]


def _aggregate_device_windows(
    events_df: DataFrame,
    window_duration: str,
    lateness: str,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    micros = (
        micros_between(time_literal(EPOCH), col("event_ts")) + _EVENT_TIME_OFFSET_MICROS
    )
    return (
        events_df.withColumn("event_time", timestamp_micros(micros))
        .withWatermark("event_time", lateness)
        .groupBy(window("event_time", window_duration), *DEVICE_KEY)
        .agg(*agg_exprs)
    )


def _to_wall_clock_time(event_time: Column) -> Column:
    micros = unix_micros(event_time) - _EVENT_TIME_OFFSET_MICROS
    return timestamp_add("MICROSECOND", micros, time_literal(EPOCH))
