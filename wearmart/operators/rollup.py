"""Roll up events per user and device.

Every rollup is a single hash aggregation with a map-side combine, so a high-volume device
shuffles one row per task and period rather than one per event.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearmart.functions.metrics import (
    LOW_BATTERY_THRESHOLD,
    final_metrics,
    partial_metrics,
    merge_partials,
    usage_metrics,
)
from wearmart.functions.time import (
    bucket_start,
    day_of,
    hour_start,
    hours,
    time_literal,
)
from wearmart.operators.sequences import SkewAwareWindow
from wearmart.operators.skew import lookup_join
from wearmart.periods import Period
from wearmart.schemas import HOURLY_KEY, HOURLY_USAGE, DEVICE_KEY
from wearmart.scratch import materialize


def rollup_period(
    events: DataFrame, period: Period, low_battery: int = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Compute usage metrics per user-device pair over any bounded period. Idle pairs are omitted."""
    if not period.is_bounded:
        raise ValueError(f"a rollup needs both bounds, got {period}")
    bounds = {
        "period_start": time_literal(period.start),
        "period_end": time_literal(period.end),
    }
    return (
        events.filter(period.holds("event_ts"))
        .groupBy(*DEVICE_KEY)
        .agg(*usage_metrics(low_battery))
        .withColumns(bounds)
        .select(HOURLY_USAGE.names)
    )


def rollup_hours(
    events: DataFrame, low_battery: int = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Compute usage metrics per clock hour and user-device pair in a single pass."""
    return (
        events.groupBy(bucket_start("event_ts").alias("period_start"), *DEVICE_KEY)
        .agg(*usage_metrics(low_battery))
        .transform(with_period_end)
        .select(HOURLY_USAGE.names)
    )


def compute_hourly_partials(
    events: DataFrame, low_battery: int = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Compute hourly counts and sums per user-device pair, for correct means over longer periods."""
    hour = bucket_start("event_ts").alias("period_start")
    return events.groupBy(hour, *DEVICE_KEY).agg(*partial_metrics(low_battery))


def reconstruct_partials(
    events: DataFrame, usage: DataFrame, low_battery: int = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Recompute the partial aggregates of hourly rows, ignoring events that arrived after the build.

    Ids increase in arrival order, so a row that counts n events was built from the first n.
    """
    bucketed_events = events.withColumn("period_start", hour_start(col("event_ts")))
    matched_events = materialize(
        lookup_join(bucketed_events, usage, HOURLY_KEY, "inner"), "events-behind"
    )
    ranked = (
        SkewAwareWindow.of(matched_events, HOURLY_KEY, ["event_id"])
        .numbered("arrival")
        .rows
    )
    source_events = ranked.filter(col("arrival") <= col("telemetry_events_count"))
    return source_events.groupBy(HOURLY_KEY).agg(*partial_metrics(low_battery))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Merge any number of partial aggregates into usage metrics per hour and user-device pair."""
    return (
        partials.groupBy(HOURLY_KEY)
        .agg(*merge_partials())
        .select(*HOURLY_KEY, *final_metrics())
        .transform(with_period_end)
        .select(HOURLY_USAGE.names)
    )


def compute_daily_partials(events: DataFrame) -> DataFrame:
    """Compute daily counts and sums per user-device pair."""
    day = day_of(col("event_ts")).alias("event_day")
    return events.groupBy(day, *DEVICE_KEY).agg(*partial_metrics())


def with_period_end(hourly: DataFrame) -> DataFrame:
    """Add the end of the hour that begins at ``period_start``."""
    return hourly.withColumn("period_end", col("period_start") + hours(1))
