"""The six usage metrics, shared by every batch and streaming rollup.

Averages cannot be re-aggregated, so the metrics are also available as *partial aggregates*: counts
and sums that are additive over any grouping and are converted to averages in the final step.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from wearmart.schemas import EVENT_ORDER

# Expected device event types. The column is free text and is matched exactly.
MOVEMENT = "movement"
ERROR = "error"
OTHER = "other"

# Battery levels strictly below this threshold count as low.
LOW_BATTERY_THRESHOLD = 15

PARTIAL_COLUMNS = [
    "telemetry_events_count",
    "movements_count",
    "errors_count",
    "battery_low_events",
    "signal_sum",
    "signal_readings",
    "noise_sum",
    "noise_readings",
]


def usage_metrics(low_battery_threshold: int = LOW_BATTERY_THRESHOLD) -> list[Column]:
    """Return expressions that aggregate events into the six usage metrics."""
    return _finalize_metrics(_partial_aggregates(low_battery_threshold))


def partial_metrics(low_battery_threshold: int = LOW_BATTERY_THRESHOLD) -> list[Column]:
    """Return expressions that compute partial aggregates from events."""
    return [
        expr.alias(name)
        for name, expr in _partial_aggregates(low_battery_threshold).items()
    ]


def merge_partials() -> list[Column]:
    """Return expressions that roll up partial aggregates to a coarser grain."""
    return [F.sum(name).alias(name) for name in PARTIAL_COLUMNS]


def final_metrics() -> list[Column]:
    """Return projections that derive the six usage metrics from a row of partial aggregates."""
    return _finalize_metrics({name: col(name) for name in PARTIAL_COLUMNS})


def active_hours_of_day() -> Column:
    """Return an aggregate that counts the distinct hours in one day's events.

    A bitmask with one bit per hour avoids the extra shuffle of a distinct count.
    """
    return bit_count(bit_or(F.expr("shiftleft(1, hour(event_ts))"))).cast("long")


def latest_non_null(value: Column, order_by: Sequence[str] = EVENT_ORDER) -> Column:
    """Return an aggregate for the latest non-null value, using event order by default."""
    return max_by(value, when(value.isNotNull(), struct(*order_by)))


def _partial_aggregates(low_battery_threshold: int) -> dict[str, Column]:
    return {
        "telemetry_events_count": F.count("*"),
        "movements_count": count_if(col("event_type") == MOVEMENT),
        "errors_count": count_if(col("event_type") == ERROR),
        "battery_low_events": count_if(col("battery_level") < low_battery_threshold),
        "signal_sum": F.sum("signal_level"),
        "signal_readings": F.count("signal_level"),
        "noise_sum": F.sum("noise_level"),
        "noise_readings": F.count("noise_level"),
    }


def _finalize_metrics(partials: Mapping[str, Column]) -> list[Column]:
    def count(name: str) -> Column:
        return partials[name].alias(name)

    def mean(sensor: str) -> Column:
        average = try_divide(partials[f"{sensor}_sum"], partials[f"{sensor}_readings"])
        return coalesce(average, lit(0.0)).alias(f"avg_{sensor}_level")

    return [
        count("telemetry_events_count"),
        count("movements_count"),
        mean("signal"),
        mean("noise"),
        count("errors_count"),
        count("battery_low_events"),
    ]
