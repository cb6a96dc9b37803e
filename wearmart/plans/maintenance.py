"""Mart maintenance jobs: backfill, repair, catch-up, restatement, deletion and compaction.

Each job processes all its hours in one pass and overwrites their stored data, so it is
idempotent and safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from wearmart.operators.enrich import (
    select_customer_attributes,
    to_mart,
    with_customer_as_of,
)
from wearmart.operators.frames import union_all
from wearmart.operators.rollup import rollup_hours
from wearmart.operators.run_log import get_built_hours
from wearmart.periods import ALL_TIME, HourSet, TimestampLike, Period, TimeFilter
from wearmart.schemas import (
    CRM_COLUMNS,
    CUSTOMER_DETAILS,
    HOURLY_KEY,
    MART,
    DEVICE_KEY,
    READING_COLUMNS,
)
from wearmart.scratch import materialize
from wearmart.sources.hourly_table import HourlyTable


def rebuild_hours(
    mart: HourlyTable, events: DataFrame, customers: DataFrame, hours: TimeFilter
) -> None:
    """Overwrite whole hours of the mart with the rollup of their events."""
    mart.replace(
        to_mart(
            _compute_hourly_usage(mart, events, hours), customers, mart.rules.null_text
        ),
        hours,
    )


def backfill(
    mart: HourlyTable,
    events: DataFrame,
    customers: DataFrame,
    period: Period = ALL_TIME,
) -> None:
    """Build or rebuild a range of hours, clearing any stored hours in it that have no events."""
    _require_whole_hours(period)
    rebuild_hours(mart, events, customers, period)


def roll_forward(
    mart: HourlyTable, events: DataFrame, customers: DataFrame, start: TimestampLike
) -> None:
    """Rebuild the hours from ``start`` onward and refresh all rows' customer attributes in one step.

    Metrics in earlier rows are preserved exactly. Attributes of deleted customers are cleared.
    """
    rebuild_period = Period.between(start)
    _require_whole_hours(rebuild_period)
    historical_usage = mart.read(Period(end=rebuild_period.start)).drop(*CRM_COLUMNS)
    usage = union_all(
        historical_usage, _compute_hourly_usage(mart, events, rebuild_period)
    )
    mart.replace(to_mart(usage, customers, mart.rules.null_text))


def repair_late_hours(
    mart: HourlyTable, events: DataFrame, late_readings: DataFrame, customers: DataFrame
) -> HourSet:
    """Rebuild and return the hours affected by late-arriving readings.

    ``late_readings`` holds the readings missing from ``events``. Stored averages cannot be updated
    incrementally, so the hours are reaggregated from both inputs.
    """
    late_readings = materialize(late_readings.select(READING_COLUMNS), "late-readings")
    hours = HourSet.of(late_readings, "event_ts")
    rebuild_hours(
        mart, union_all(events.select(READING_COLUMNS), late_readings), customers, hours
    )
    return hours


def catch_up(
    mart: HourlyTable,
    events: DataFrame,
    customers: DataFrame,
    runs: DataFrame,
    period: Period = ALL_TIME,
) -> HourSet:
    """Build the period's hours that have events but no successful run, and return those hours."""
    _require_whole_hours(period)
    event_hours = HourSet.of(events.filter(period.holds("event_ts")), "event_ts")
    missing_hours = event_hours - HourSet.of(get_built_hours(runs), "period_start")
    rebuild_hours(mart, events, customers, missing_hours)
    return missing_hours


def restore_from_run_log(
    mart: HourlyTable, events: DataFrame, snapshots: DataFrame, runs: DataFrame
) -> DataFrame:
    """Rebuild every hour the run log records as built, using customer snapshots as of its last run.

    Returns the restored rows with ``built_at``, the start time of that run.
    """
    built_hours = materialize(get_built_hours(runs), "built-hours")
    hours = HourSet.of(built_hours, "period_start")
    usage = _compute_hourly_usage(mart, events, hours).join(built_hours, "period_start")
    filled_snapshots = snapshots.fillna(mart.rules.null_text, CUSTOMER_DETAILS)
    mart.replace(
        with_customer_as_of(usage, filled_snapshots, "built_at", "loaded_at"), hours
    )
    return mart.read().join(built_hours, "period_start")


def restate_customers(mart: HourlyTable, customers: DataFrame) -> DataFrame:
    """Update stored rows with current customer attributes and return the rows that changed.

    Metrics are not recomputed, and hours without a changed row are not rewritten.
    """
    attributes = struct(*CRM_COLUMNS)
    current = select_customer_attributes(customers, mart.rules.null_text).select(
        *DEVICE_KEY, attributes.alias("current")
    )
    stale_rows = (
        mart.read().join(current, DEVICE_KEY).filter(attributes != col("current"))
    )
    stale_rows = materialize(stale_rows.select(HOURLY_KEY), "outdated-rows")
    hours = HourSet.of(stale_rows, "period_start")
    if hours:
        updates = materialize(
            current.join(stale_rows.select(DEVICE_KEY).distinct(), DEVICE_KEY),
            "changed",
        )
        update_exprs = {name: coalesce(f"current.{name}", name) for name in CRM_COLUMNS}
        mart.replace(
            mart.read(hours)
            .join(updates, DEVICE_KEY, "left")
            .withColumns(update_exprs),
            hours,
        )
    return mart.read(hours).join(stale_rows, HOURLY_KEY, "left_semi").select(MART.names)


def delete_window(table: HourlyTable, window: Period) -> None:
    """Delete the hourly rows whose start and end exactly match the window.

    Every stored row spans one clock hour, so any other window is a no-op.
    """
    if window.is_clock_hour:
        table.clear(window)


def compact_months(mart: HourlyTable, months: Period = ALL_TIME) -> None:
    """Compact whole months into a few large files per user bucket.

    The data is unchanged, and the mart stays usable even if the job fails. Afterwards, a user's
    report reads one bucket per compacted month instead of every hourly partition.
    """
    if not months.is_whole_months:
        raise ValueError(f"the mart is folded by whole months, got {months}")
    mart.replace(mart.read(months), months)


def _compute_hourly_usage(
    mart: HourlyTable, events: DataFrame, hours: TimeFilter
) -> DataFrame:
    return rollup_hours(
        events.filter(hours.may_hold("event_ts")), mart.rules.low_battery
    )


def _require_whole_hours(period: Period) -> None:
    if not period.is_whole_hours:
        raise ValueError(f"the mart is built by whole clock hours, got {period}")
