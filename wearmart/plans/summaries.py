"""Daily aggregate tables maintained alongside the hourly mart."""

from pyspark.sql import DataFrame

from wearmart import schemas
from wearmart.operators.sketches import build_daily_user_sketches
from wearmart.operators.usage import compute_daily_usage
from wearmart.periods import ALL_TIME, Period
from wearmart.schemas import DEVICE_KEY
from wearmart.sources.time_table import TimePartitionedTable
from wearmart.sources.warehouse import Warehouse

DAILY_MART_TABLE = "report_mart_user_telemetry_daily"
USER_SUMMARIES_TABLE = "daily_user_summaries"


def refresh_daily_mart(
    warehouse: Warehouse,
    events: DataFrame,
    customers: DataFrame,
    days: Period = ALL_TIME,
) -> TimePartitionedTable:
    """Overwrite whole days in the daily mart and return the table."""
    table = daily_mart_table(warehouse)
    table.replace(
        compute_daily_usage(
            _filter_events_by_days(events, days), customers, warehouse.rules
        ),
        days,
    )
    return table


def daily_mart_table(warehouse: Warehouse) -> TimePartitionedTable:
    """Return the table of daily usage per device key, enriched with customer attributes."""
    path = warehouse.location(DAILY_MART_TABLE)
    sort_columns = [*DEVICE_KEY, "event_day"]
    return TimePartitionedTable(
        warehouse.spark, path, schemas.DAILY_MART, "event_day", sort_columns, "month"
    )


def refresh_user_summaries(
    warehouse: Warehouse, events: DataFrame, days: Period = ALL_TIME
) -> TimePartitionedTable:
    """Overwrite whole days in the table of mergeable user sketches and return the table."""
    table = user_summaries_table(warehouse)
    table.replace(build_daily_user_sketches(_filter_events_by_days(events, days)), days)
    return table


def user_summaries_table(warehouse: Warehouse) -> TimePartitionedTable:
    """Return the table of daily event counts and distinct-user sketches."""
    path = warehouse.location(USER_SUMMARIES_TABLE)
    return TimePartitionedTable(
        warehouse.spark, path, schemas.USER_SKETCHES, "event_day", [], "month"
    )


def _filter_events_by_days(events: DataFrame, days: Period) -> DataFrame:
    if not days.is_whole_days:
        raise ValueError(f"daily tables are refreshed by whole days, got {days}")
    return events.filter(days.holds("event_ts"))
