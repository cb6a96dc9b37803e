"""Rank device-days by a multivariate anomaly score over signal, noise, errors and battery usage.

The score is the Mahalanobis distance from the fleet mean. It accounts for correlated features, so a
day with many errors and low noise scores higher than one with many errors and high noise.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    greatest,
    least,
    lit,
    percentile_approx,
    signum,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from wearmart.functions.metrics import ERROR, LOW_BATTERY_THRESHOLD, active_hours_of_day
from wearmart.functions.predicates import finite_or_null
from wearmart.functions.time import day_of
from wearmart.operators.sequences import SkewAwareWindow
from wearmart.schemas import EVENT_ORDER, DEVICE_KEY
from wearmart.scratch import materialize

_DEVICE_DAY_KEY = [*DEVICE_KEY, "event_day"]

# Maps each feature to the column that holds its reading count.
_FEATURES = {
    "avg_signal_level": "signal_readings",
    "avg_noise_level": "noise_readings",
    "error_percent": "event_count",
    "battery_drop_per_hour": "battery_readings",
    "low_battery_percent": "battery_readings",
}

# A feature with this many readings gets weight 0.5, so sparse days do not dominate the ranking.
_SHRINKAGE_PRIOR_READINGS = 5

# Two-sided coverage of a normal distribution, and the corresponding z-score.
_USUAL_SHARE, _USUAL_REACH = 0.99, 2.576

_QUANTILE_ACCURACY = 1000


def rank_device_days(events: DataFrame) -> DataFrame:
    """Return each device-day's features, ``anomaly_score``, ``rank_no`` and ``main_cause``."""
    device_days = materialize(_build_device_day_features(events), "device-days")
    device_days = device_days.withColumn(
        "deviations", _deviations_from_fleet_mean(device_days)
    )
    device_days = device_days.withColumn("deviations", _scale_deviations(device_days))
    scored = device_days.select(
        *DEVICE_KEY,
        "event_day",
        _mahalanobis_distance(device_days).alias("anomaly_score"),
        _main_cause().alias("main_cause"),
        "event_count",
        *_FEATURES,
    )
    sort_order = [desc("anomaly_score"), *DEVICE_KEY, "event_day"]
    ranking = SkewAwareWindow.of(scored, [], sort_order).numbered("rank_no")
    return ranking.rows.select("rank_no", *scored.columns)


def _build_device_day_features(events: DataFrame) -> DataFrame:
    signal = finite_or_null(col("signal_level"))
    noise = finite_or_null(col("noise_level"))
    battery = when(col("battery_level").between(0, 100), col("battery_level"))
    dated_events = events.withColumn("event_day", day_of(col("event_ts")))
    windowed = SkewAwareWindow.of(
        dated_events, _DEVICE_DAY_KEY, EVENT_ORDER
    ).last_before(level_before=battery)
    # Only decreases count as battery usage; an increase means the device was charging.
    battery_drop = when(
        battery.isNotNull(), greatest(col("level_before") - battery, lit(0))
    )
    return windowed.rows.groupBy(_DEVICE_DAY_KEY).agg(
        count("*").alias("event_count"),
        count(signal).alias("signal_readings"),
        count(noise).alias("noise_readings"),
        count(battery).alias("battery_readings"),
        avg(signal).alias("avg_signal_level"),
        avg(noise).alias("avg_noise_level"),
        (100 * avg((col("event_type") == ERROR).cast("int"))).alias("error_percent"),
        (F.sum(battery_drop) / active_hours_of_day()).alias("battery_drop_per_hour"),
        (100 * avg((battery < LOW_BATTERY_THRESHOLD).cast("int"))).alias(
            "low_battery_percent"
        ),
    )


def _deviations_from_fleet_mean(device_days: DataFrame) -> Column:
    """Return each feature's deviation from the fleet mean, weighted by reading count (0 if none).

    A signed square-root transform is applied first to compress the features' long upper tails.
    """
    sqrt_features = {
        name: signum(name) * sqrt(F.abs(finite_or_null(col(name))))
        for name in _FEATURES
    }
    means = device_days.agg(
        *(avg(feature).alias(name) for name, feature in sqrt_features.items())
    ).first()
    deviations = []
    for name, count_col in _FEATURES.items():
        weight = col(count_col) / (col(count_col) + _SHRINKAGE_PRIOR_READINGS)
        deviations.append(
            coalesce(weight * (sqrt_features[name] - (means[name] or 0.0)), lit(0.0))
        )
    return array(*deviations)


def _scale_deviations(device_days: DataFrame) -> Column:
    """Scale each deviation so the 99th percentile of its magnitude matches a standard normal's.

    Scaling by the standard deviation would let a zero-inflated feature, such as the low battery
    percentage, fill the top of the ranking with days that are not actually rare. Constant features
    are scaled to 0.
    """

    def estimate_spread(deviation: Column) -> Column:
        quantile = percentile_approx(F.abs(deviation), _USUAL_SHARE, _QUANTILE_ACCURACY)
        return greatest(quantile, stddev_pop(deviation), lit(0.0))

    spreads = device_days.agg(*map(estimate_spread, _deviations())).first()
    scales = [_USUAL_REACH / spread if spread > 1e-9 else 0.0 for spread in spreads]
    return array(
        *(value * scale for value, scale in zip(_deviations(), scales, strict=True))
    )


def _mahalanobis_distance(device_days: DataFrame) -> Column:
    """Compute the Mahalanobis distance of the scaled deviations."""
    # Clip outliers before estimating the covariance, or they would distort it and mask themselves.
    limit = lit(_USUAL_REACH)
    clipped = [greatest(-limit, least(deviation, limit)) for deviation in _deviations()]
    moments = device_days.agg(
        *(array(*(covar_pop(a, b) for b in clipped)) for a in clipped)
    ).first()
    covariance = np.nan_to_num(np.array(moments, dtype=float)) + 1e-3 * np.eye(
        len(clipped)
    )
    stddevs = np.sqrt(np.diag(covariance))
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance / np.outer(stddevs, stddevs))
    )
    whitened = (
        sum(
            value * weight for value, weight in zip(_deviations(), weights, strict=True)
        )
        for weights in whitening.tolist()
    )
    return sqrt(sum(component**2 for component in whitened))


def _main_cause() -> Column:
    causes = (
        struct(F.abs(deviation).alias("size"), lit(name).alias("name"))
        for deviation, name in zip(_deviations(), _FEATURES, strict=True)
    )
    return greatest(*causes)["name"]


def _deviations() -> list[Column]:
    return [col("deviations")[i] for i in range(len(_FEATURES))]
