"""Segment device events into episodes: sessions, error bursts, battery cycles, wearer intervals."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    last,
    lit,
    try_divide,
    when,
)

from wearmart.functions.metrics import (
    ERROR,
    LOW_BATTERY_THRESHOLD,
    final_metrics,
    latest_non_null,
    partial_metrics,
    merge_partials,
)
from wearmart.functions.time import (
    MICROS_PER_HOUR,
    bucket_start,
    hour_start,
    hours,
    micros_between,
    minutes,
)
from wearmart.operators.sequences import SkewAwareWindow
from wearmart.operators.skew import lookup_join
from wearmart.schemas import EVENT_ORDER, DEVICE_KEY
from wearmart.scratch import materialize


def sessionize_events(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Compute usage metrics per session. A gap of ``gap_minutes`` or more ends a session."""
    buckets = _sessionize_buckets(
        events, gap_minutes, lambda gap, limit: gap < limit, partial_metrics()
    )
    return (
        buckets.groupBy(*DEVICE_KEY, "chain_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            *merge_partials(),
        )
        .select(*DEVICE_KEY, "session_start", "session_end", *final_metrics())
    )


def detect_error_bursts(
    events: DataFrame, gap_minutes: int = 5, min_errors: int = 3
) -> DataFrame:
    """Find bursts of at least ``min_errors`` errors spaced at most ``gap_minutes`` apart.

    Each burst includes the last battery and noise readings before its start.
    """
    errors = events.filter(col("event_type") == ERROR)
    aggregates = [count("*").alias("errors")]
    bursts = (
        _sessionize_buckets(
            errors, gap_minutes, lambda gap, limit: gap <= limit, aggregates
        )
        .groupBy(*DEVICE_KEY, "chain_no")
        .agg(
            F.min("first_ts").alias("burst_start"),
            F.max("last_ts").alias("burst_end"),
            F.sum("errors").alias("errors_count"),
        )
        .filter(col("errors_count") >= min_errors)
        .drop("chain_no")
    )
    reading_cols = {"battery_before": "battery_level", "noise_before": "noise_level"}
    return _with_prior_readings(
        materialize(bursts, "bursts"), "burst_start", events, reading_cols
    )


def detect_discharge_cycles(events: DataFrame) -> DataFrame:
    """Group valid battery readings into cycles between charges and compute their drain rates."""
    level = col("battery_level")
    readings = events.filter(level.between(0, 100)).select(
        *DEVICE_KEY, *EVENT_ORDER, level
    )
    is_new_cycle = col("previous").isNull() | (level > col("previous"))
    elapsed_hours = micros_between(col("start_ts"), col("end_ts")) / MICROS_PER_HOUR
    drain_rate = try_divide(col("start_level") - col("end_level"), elapsed_hours)
    # The level never increases within a cycle, so max and min give the first and last readings.
    return (
        SkewAwareWindow.of(readings, DEVICE_KEY, EVENT_ORDER)
        .last_before(previous=level)
        .running_sum(cycle_no=is_new_cycle.cast("int"))
        .rows.groupBy(*DEVICE_KEY, "cycle_no")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.max(level).alias("start_level"),
            F.min(level).alias("end_level"),
            count("*").alias("reading_count"),
            count_if(level < LOW_BATTERY_THRESHOLD).alias("low_count"),
        )
        .withColumn("drain_per_hour", drain_rate)
    )


def build_wearer_intervals(events: DataFrame) -> DataFrame:
    """Group consecutive events from the same user into intervals for each shared prosthesis."""
    key_cols = ["prosthesis_id"]
    shared_devices = (
        events.select(*DEVICE_KEY)
        .distinct()
        .groupBy(*key_cols)
        .count()
        .filter(col("count") > 1)
    )
    shared_devices = materialize(shared_devices.select(*key_cols), "shared-devices")
    shared_events = lookup_join(
        events.select(*DEVICE_KEY, *EVENT_ORDER), shared_devices, key_cols, "left_semi"
    )
    user_changed = ~col("previous").eqNullSafe(col("user_id"))
    return (
        SkewAwareWindow.of(shared_events, key_cols, EVENT_ORDER)
        .last_before(previous=col("user_id"))
        .running_sum(stint_no=user_changed.cast("int"))
        .rows.groupBy(*key_cols, "stint_no", "user_id")
        .agg(
            F.max(when(user_changed, col("previous"))).alias("previous_user_id"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            count("*").alias("event_count"),
        )
    )


def _with_prior_readings(
    episodes: DataFrame,
    start_col: str,
    events: DataFrame,
    reading_cols: Mapping[str, str],
) -> DataFrame:
    """Add the user-device pair's last non-null readings from strictly before each episode starts.

    Events are pre-aggregated by the next episode start in the same hour, or by the end of the hour
    if there is none, so the window sorts only one row of readings per such timestamp.
    A pair's episodes start at least a minute apart, which bounds each hour's array of starts.
    """
    event_ts = col("event_ts")
    join_keys = [*DEVICE_KEY, "hour"]
    hourly_starts = (
        episodes.withColumn("hour", hour_start(col(start_col)))
        .groupBy(join_keys)
        .agg(collect_list(start_col).alias("starts"))
    )
    next_start = array_min(F.filter("starts", lambda start_ts: start_ts > event_ts))
    prior_readings = (
        lookup_join(
            events.withColumn("hour", bucket_start("event_ts")),
            hourly_starts,
            join_keys,
        )
        .groupBy(
            *DEVICE_KEY, coalesce(next_start, col("hour") + hours(1)).alias(start_col)
        )
        .agg(
            *(
                latest_non_null(col(column)).alias(name)
                for name, column in reading_cols.items()
            )
        )
    )
    as_of_window = Window.partitionBy(*DEVICE_KEY).orderBy(start_col)
    return (
        episodes.withColumn("is_episode", lit(True))
        .unionByName(prior_readings, allowMissingColumns=True)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(as_of_window)
                for name in reading_cols
            }
        )
        .filter(col("is_episode"))
        .drop("is_episode")
    )


def _sessionize_buckets(
    events: DataFrame,
    gap_minutes: int,
    is_same_session: Callable[[Column, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate events into time buckets per user-device pair and assign session numbers.

    Buckets are ``gap_minutes`` long, so no session boundary can fall within one. Only buckets are
    shuffled and sorted, and their count per pair is bounded by the time range, not event volume.
    """
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("first_ts")
    gap = col("first_ts") - lag("last_ts").over(device_window)
    return (
        events.groupBy(
            *DEVICE_KEY,
            bucket_start("event_ts", f"{gap_minutes:d} minutes").alias("bucket"),
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            *aggregates,
        )
        .withColumn(
            "begins", when(is_same_session(gap, minutes(gap_minutes)), 0).otherwise(1)
        )
        .withColumn("chain_no", F.sum("begins").over(device_window))
    )
