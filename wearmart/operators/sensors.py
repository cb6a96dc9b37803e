"""Sensor health per device: dropouts, outliers, a smoothed baseline and drift."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    floor,
    inline,
    lead,
    lit,
    regr_slope,
    row_number,
    struct,
    when,
)

from wearmart.functions.predicates import is_finite
from wearmart.functions.time import (
    MICROS_PER_DAY,
    bucket_start,
    hours,
    micros_between,
    time_literal,
)
from wearmart.operators.sequences import rank_within_key, exact_quantile
from wearmart.periods import EARLIEST_PLAUSIBLE, Period
from wearmart.schemas import DEVICE_KEY

SENSORS = ["signal_level", "noise_level", "battery_level"]

# Rows per exponential smoothing block. Weights over this many rows stay well within a double's range.
_SMOOTHING_BLOCK = 128


def detect_dropouts(events: DataFrame, min_events: int = 5) -> DataFrame:
    """Find intervals in which a user-device pair kept sending events but a ``sensor`` had no readings.

    The mart shows these hours with a mean of 0, indistinguishable from a true zero. A dropout is a
    maximal run of the pair's active hours without a reading, and ``is_ongoing`` if no active hour
    follows. Isolated nulls are common, so ``is_sustained`` requires at least ``min_events`` events.
    """
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("first_ts")
    # Gaps and islands: the running count of readings is constant within a dropout, so it is the group key.
    sensor_states = [
        struct(
            lit(sensor).alias("sensor"),
            col(sensor).alias("readings"),
            F.sum(sensor).over(device_window).alias("readings_so_far"),
        )
        for sensor in SENSORS
    ]
    return (
        events.groupBy(*DEVICE_KEY, bucket_start("event_ts").alias("hour"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("events"),
            *(count(sensor).alias(sensor) for sensor in SENSORS),
        )
        .withColumns(
            {
                "states": array(*sensor_states),
                "is_last": lead("hour").over(device_window).isNull(),
            }
        )
        .select(
            *DEVICE_KEY, "first_ts", "last_ts", "events", "is_last", inline("states")
        )
        .filter(col("readings") == 0)
        .groupBy(*DEVICE_KEY, "sensor", "readings_so_far")
        .agg(
            F.min("first_ts").alias("dropout_start"),
            F.max("last_ts").alias("dropout_end"),
            count("*").alias("hour_count"),
            F.sum("events").alias("event_count"),
            bool_or("is_last").alias("is_ongoing"),
            (F.sum("events") >= min_events).alias("is_sustained"),
        )
        .drop("readings_so_far")
    )


def detect_signal_outliers(
    events: DataFrame, min_readings: int = 20, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find signal readings more than ``iqr_multiplier`` IQRs outside their user-device pair's quartiles."""
    signal = col("signal_level")
    q1 = col("q1")
    q3 = col("q3")
    readings = events.filter(is_finite(signal)).select(
        "event_id", "event_ts", *DEVICE_KEY, signal
    )
    is_outlier = (signal < q1 - iqr_multiplier * (q3 - q1)) | (
        signal > q3 + iqr_multiplier * (q3 - q1)
    )
    return (
        rank_within_key(readings, DEVICE_KEY, ["signal_level", "event_id"])
        .totals(
            q1=exact_quantile("signal_level", 1, 4),
            q3=exact_quantile("signal_level", 3, 4),
        )
        .rows.filter((col("size") >= min_readings) & is_outlier)
        .select(*readings.columns, q1, q3)
    )


def compute_signal_baselines(events: DataFrame, weight: float = 0.2) -> DataFrame:
    """Compute each user-device pair's hourly mean signal and its exponentially smoothed ``baseline``.

    The baseline starts at the first mean and is updated with ``weight`` as the smoothing factor.
    The recurrence unrolls into a weighted running sum, which a window function can compute. The
    weights would underflow over a long history, so they reset for each block of rows, and each block
    carries over the decayed totals of all preceding blocks. No terms are truncated.
    """
    if not 0 < weight <= 0.9:
        raise ValueError(f"the weight must be above 0 and at most 0.9, got {weight}")
    mean = col("avg_signal_level")
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("period_start")
    block_index = floor(col("step") / _SMOOTHING_BLOCK)
    block_window = Window.partitionBy(*DEVICE_KEY, block_index).orderBy("period_start")
    preceding_window = device_window.rowsBetween(Window.unboundedPreceding, -1)

    def decay(steps: Column | int) -> Column:
        return F.pow(lit(1 - weight), steps)

    steps_elapsed = col("step") % _SMOOTHING_BLOCK + 1
    steps_remaining = _SMOOTHING_BLOCK - steps_elapsed
    term = when(col("step") == 0, mean).otherwise(weight * mean)
    block_total = when(steps_remaining == 0, col("at_block_end"))
    carryover = aggregate(
        "block_totals", lit(0.0), lambda acc, x: acc * decay(_SMOOTHING_BLOCK) + x
    )
    baseline = col("at_block_end") / decay(steps_remaining) + carryover * decay(
        steps_elapsed
    )
    return (
        events.filter(is_finite(col("signal_level")))
        .groupBy(bucket_start("event_ts").alias("period_start"), *DEVICE_KEY)
        .agg(avg("signal_level").alias("avg_signal_level"))
        .withColumn("step", row_number().over(device_window) - 1)
        .withColumn(
            "at_block_end", F.sum(term * decay(steps_remaining)).over(block_window)
        )
        .withColumn("block_totals", collect_list(block_total).over(preceding_window))
        .select(
            "period_start",
            *DEVICE_KEY,
            mean,
            when(col("step") == 0, mean).otherwise(baseline).alias("baseline"),
        )
    )


def compute_noise_trends(
    events: DataFrame, min_readings: int = 20, since: datetime = EARLIEST_PLAUSIBLE
) -> DataFrame:
    """Compute the least-squares noise slope per day for user-device pairs observed for at least a day."""
    noise = col("noise_level")
    ts = col("event_ts")
    elapsed_days = micros_between(time_literal(since), ts) / MICROS_PER_DAY
    return (
        events.filter(is_finite(noise) & Period(since).holds("event_ts"))
        .select(*DEVICE_KEY, ts, noise, elapsed_days.alias("days"))
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("reading_count"),
            avg(noise).alias("avg_noise_level"),
            regr_slope(noise, "days").alias("slope"),
            (F.min(noise) == F.max(noise)).alias("is_flat"),
            (F.max(ts) - F.min(ts)).alias("observed"),
        )
        .filter((col("reading_count") >= min_readings) & (col("observed") >= hours(24)))
        .select(
            *DEVICE_KEY,
            "reading_count",
            "avg_noise_level",
            when(col("is_flat"), 0.0).otherwise(col("slope")).alias("slope_per_day"),
        )
    )
