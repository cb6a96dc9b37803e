"""Forecast next week's hourly event volume per country.

The forecast is the product of a country's daily volume, its hour-of-day share and a fleet-wide
day-of-week factor. Fleet-wide spikes are capped first because they do not recur, and the hourly
shares of low-volume countries are smoothed toward the fleet-wide shares.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from wearmart.functions.time import bucket_start, hour_number, time_literal
from wearmart.operators.enrich import with_country
from wearmart.periods import EPOCH, HOUR, Period
from wearmart.schemas import DEVICE_KEY
from wearmart.scratch import materialize
from wearmart.sources.warehouse import Warehouse

FORECAST_TABLE = "load_forecast"
FORECAST_ERRORS_TABLE = "load_forecast_errors"

_WEEK = timedelta(weeks=1)
_WEEK_HOURS = _WEEK // HOUR

# Cap hourly volume at this multiple of the fleet-wide median for the same hour of day.
_SURGE_LIMIT = 2.0

# Prior strength: at this event count, country and fleet-wide hourly shares have equal weight.
_PRIOR_EVENTS = 3000


def forecast_and_validate(
    warehouse: Warehouse, events: DataFrame, customers: DataFrame, training: Period
) -> DataFrame:
    """Publish and return next week's forecast, and publish its error against two baselines."""
    forecast = warehouse.publish(
        FORECAST_TABLE, forecast_week(events, customers, training)
    )
    warehouse.publish(FORECAST_ERRORS_TABLE, evaluate_forecast(forecast))
    return forecast.select(
        "country", "period_start", "actual_events", "forecast_events"
    )


def forecast_week(
    events: DataFrame, customers: DataFrame, training: Period
) -> DataFrame:
    """Forecast event counts per country and hour for the week after the training period.

    Returns ``forecast_events``, the ``actual_events`` observed so far and two naive baselines:
    the hourly ``training_mean`` and ``week_earlier``, the count for the same hour a week before.
    """
    training_hours = (
        (training.end - training.start) // HOUR if training.is_bounded else 0
    )
    if training_hours < _WEEK_HOURS or not training.is_whole_days:
        raise ValueError(
            f"training needs at least a week of whole days, got {training}"
        )
    hour, volume = col("hour"), col("events")
    counts = materialize(
        _count_hourly_events(events, customers, training), "hourly-load"
    )
    history = counts.filter(hour < training_hours)
    cap_factors, fleet_shares, weekday_factors = _fit_fleet_seasonality(
        history, training_hours
    )

    capped_volume = volume * cap_factors[hour]
    hourly_totals = (
        F.sum(when(hour % 24 == h, capped_volume).otherwise(0)) for h in range(24)
    )
    country_stats = history.groupBy("country").agg(
        (F.sum(volume) / training_hours).alias("training_mean"),
        F.sum(capped_volume).alias("usual"),
        array(*hourly_totals).alias("by_hour"),
    )
    hour_share = (
        col("by_hour")[hour % 24] + _PRIOR_EVENTS * fleet_shares[hour % 24]
    ) / (col("usual") + _PRIOR_EVENTS)
    daily_volume = (
        col("usual") / (training_hours / 24) * weekday_factors[floor(hour / 24) % 7]
    )
    join_keys = ["country", "hour"]
    lagged_counts = counts.select("country", hour + _WEEK_HOURS, volume).toDF(
        *join_keys, "week_earlier"
    )
    forecast_hours = sequence(
        lit(training_hours), lit(training_hours + _WEEK_HOURS - 1)
    )
    return (
        country_stats.withColumn("hour", explode(forecast_hours))
        .join(counts, join_keys, "left")
        .join(lagged_counts, join_keys, "left")
        .fillna(0, ["events", "week_earlier"])
        .select(
            "country",
            (time_literal(training.start) + make_dt_interval(hours=hour)).alias(
                "period_start"
            ),
            volume.alias("actual_events"),
            (daily_volume * hour_share).alias("forecast_events"),
            "training_mean",
            "week_earlier",
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return the sum of squared errors per ``method``: the forecast and both baselines."""
    methods = ["forecast_events", "training_mean", "week_earlier"]
    errors = (
        F.sum((col(name) - col("actual_events")) ** 2).alias(name) for name in methods
    )
    return forecast.agg(*errors).unpivot([], methods, "method", "squared_error")


def _count_hourly_events(
    events: DataFrame, customers: DataFrame, training: Period
) -> DataFrame:
    """Count events per country and hour over the training period and the following week.

    ``hour`` is the offset from the start of training.
    """
    hour = hour_number("period_start") - (training.start - EPOCH) // HOUR
    device_counts = (
        events.filter(Period(training.start, training.end + _WEEK).holds("event_ts"))
        .groupBy(bucket_start("event_ts").alias("period_start"), *DEVICE_KEY)
        .count()
    )
    return (
        with_country(device_counts, customers)
        .groupBy("country", hour.cast("int").alias("hour"))
        .agg(F.sum("count").alias("events"))
    )


def _fit_fleet_seasonality(
    history: DataFrame, training_hours: int
) -> tuple[Column, Column, Column]:
    """Estimate seasonality from fleet-wide hourly totals.

    Returns three array literals: the fraction of each training hour's volume left after capping,
    the hour-of-day shares, and the day-of-week factors indexed from the first training day.
    """
    hourly_totals = np.zeros(training_hours)
    for hour, volume in history.groupBy("hour").agg(F.sum("events")).collect():
        hourly_totals[hour] = volume
    hourly_by_day = hourly_totals.reshape(-1, 24)
    caps = _SURGE_LIMIT * np.maximum(
        np.median(hourly_by_day, axis=0), hourly_by_day.mean() / 2
    )
    capped_volume = np.minimum(hourly_by_day, caps)
    daily_totals = capped_volume.sum(axis=1)
    weekday_means = np.array([daily_totals[weekday::7].mean() for weekday in range(7)])

    def to_ratio_array(
        numerator: np.ndarray, denominator: np.ndarray | float
    ) -> Column:
        return lit((numerator / np.maximum(denominator, 1e-9)).tolist())

    return (
        to_ratio_array(capped_volume.ravel(), hourly_totals),
        to_ratio_array(capped_volume.sum(axis=0), capped_volume.sum()),
        to_ratio_array(weekday_means, daily_totals.mean()),
    )
