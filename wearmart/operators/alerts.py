"""Detect alert conditions in events and compute the state needed for incremental monitoring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, struct

from wearmart.functions.metrics import LOW_BATTERY_THRESHOLD, latest_non_null
from wearmart.functions.time import bucket_start, hours
from wearmart.operators.sequences import SkewAwareWindow
from wearmart.schemas import EVENT_ORDER, DEVICE_KEY

# A device with no events for longer than this is reported as inactive.
SILENCE_HOURS = 48


def get_latest_device_states(events: DataFrame) -> DataFrame:
    """Return the event count, latest event and latest non-null readings per user-device pair."""
    columns = ["event_type", "signal_level", "noise_level", "battery_level"]
    return events.groupBy(*DEVICE_KEY).agg(
        F.max("event_ts").alias("last_event_ts"),
        *(latest_non_null(col(name)).alias(f"last_{name}") for name in columns),
        count("*").alias("event_count"),
    )


def detect_battery_drops(
    events: DataFrame, threshold: int = LOW_BATTERY_THRESHOLD, with_latest: bool = False
) -> DataFrame:
    """Return low battery readings whose ``previous_level`` is null or at least ``threshold``.

    ``with_latest`` also keeps the readings at each user-device pair's latest timestamp and adds an
    ``is_drop`` flag, so :func:`get_latest_battery_readings` does not need to rescan the events.
    """
    level = col("battery_level")
    was_low = coalesce(col("previous_level") < threshold, lit(False))
    is_drop = (level < threshold) & ~was_low
    readings = SkewAwareWindow.of(
        events.filter(level.isNotNull()), DEVICE_KEY, EVENT_ORDER
    )
    if not with_latest:
        return readings.last_before(previous_level=level).rows.filter(is_drop)
    return (
        readings.totals(latest_ts=F.max("event_ts"))
        .last_before(previous_level=level)
        .rows.filter(is_drop | col("event_ts").eqNullSafe(col("latest_ts")))
        .withColumn("is_drop", is_drop)
        .drop("latest_ts")
    )


def get_latest_battery_readings(events: DataFrame) -> DataFrame:
    """Return the latest battery reading per user-device pair.

    This is the only state :func:`detect_battery_drops` needs between runs.
    """
    reading = struct(*EVENT_ORDER, "battery_level")
    readings = events.filter(col("battery_level").isNotNull())
    return (
        readings.groupBy(*DEVICE_KEY)
        .agg(F.max(reading).alias("last"))
        .select(*DEVICE_KEY, "last.*")
    )


def build_activity_spans(
    events: DataFrame, silence_hours: int = SILENCE_HOURS
) -> DataFrame:
    """Return the first and last event timestamps per user-device pair and time bucket.

    Buckets are ``silence_hours`` long, so an inactivity gap cannot fall entirely within one.
    """
    return (
        events.groupBy(
            *DEVICE_KEY,
            bucket_start("event_ts", f"{silence_hours:d} hours").alias("bucket"),
        )
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
        .drop("bucket")
    )


def detect_inactivity_gaps(
    spans: DataFrame, silence_hours: int = SILENCE_HOURS
) -> DataFrame:
    """Return the gaps longer than ``silence_hours`` for each user-device pair.

    Ongoing gaps are measured up to the latest event timestamp across all pairs.
    """
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy(
        "first_event_ts", "last_event_ts"
    )
    due_at = col("last_event_ts") + hours(silence_hours)
    return (
        spans.withColumns(
            {"due_at": due_at, "next": lead("first_event_ts").over(device_window)}
        )
        .filter(coalesce("next", _max_event_ts(spans)) > col("due_at"))
        .select(*DEVICE_KEY, "last_event_ts", "due_at")
    )


def get_open_spans(spans: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Return the latest span of each user-device pair that has not timed out.

    This is the only state :func:`detect_inactivity_gaps` needs between runs.
    """
    latest_bounds = (
        F.max(name).alias(name) for name in ("first_event_ts", "last_event_ts")
    )
    is_open = col("last_event_ts") + hours(silence_hours) >= _max_event_ts(spans)
    return spans.filter(is_open).groupBy(*DEVICE_KEY).agg(*latest_bounds)


def _max_event_ts(spans: DataFrame) -> Column:
    return spans.agg(F.max("last_event_ts")).scalar()
