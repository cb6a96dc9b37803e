"""Hourly job that stages customer and telemetry data and builds the report mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wearmart.operators.customers import to_staging
from wearmart.operators.enrich import to_mart
from wearmart.operators.rollup import rollup_period
from wearmart.periods import DAY, Period
from wearmart.plans.attempts import DEFAULT_RETRY, RetryPolicy, exclusive_run
from wearmart.plans.customers import compact_staging, get_latest_staged_customers
from wearmart.plans.maintenance import compact_months
from wearmart.session import run_in_parallel
from wearmart.sources.files import Sources
from wearmart.sources.warehouse import Warehouse

# With hourly loads, customer staging is compacted once a day.
LOADS_PER_COMPACTION = 24

# The previous month is compacted in the first hour of this day of the month.
MONTHLY_COMPACTION_DAY = 7


def refresh_hour(
    warehouse: Warehouse,
    sources: Sources,
    hour: Period,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> None:
    """Load both staging tables in parallel, then build the hour in the mart.

    Each step is safe to repeat, so failed steps are retried and the whole job can be rerun.
    Only one run can work on a warehouse at a time. Customer staging is periodically compacted at
    the end of a run to limit the number of snapshots later runs read. Once a month, after late
    readings have stopped arriving, the previous month is also compacted to keep reports fast.
    """
    _require_clock_hour(hour)

    def load_customers() -> None:
        retry.run(
            "customer load", lambda: stage_customers(warehouse, sources.customers())
        )

    def load_telemetry() -> None:
        retry.run(
            "telemetry load",
            lambda: stage_telemetry(warehouse, sources.events(hour), hour),
        )

    with exclusive_run(warehouse):
        retry.run("table creation", warehouse.create_reporting_tables)
        run_in_parallel(warehouse.spark, load_customers, load_telemetry)
        retry.run("mart build", lambda: build_mart_hour(warehouse, hour))
        retry.run("staging compaction", lambda: _compact_staging_if_due(warehouse))
        retry.run("month folding", lambda: _compact_month_if_due(warehouse, hour))


def stage_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Append a full customer snapshot to staging under the next ``load_id``.

    Earlier loads are retained, so events of customers deleted at the source can still be
    enriched. Duplicate or partial loads are safe because readers select one version per device key.
    """
    staging = warehouse.customer_staging.create()
    load_id = lit((staging.greatest("load_id") or 0) + 1).cast("long")
    staging.append(
        to_staging(customers.withColumn("load_id", load_id), warehouse.rules.null_text)
    )


def stage_telemetry(warehouse: Warehouse, events: DataFrame, hour: Period) -> None:
    """Roll up one hour of events and overwrite that hour in staging, even if the result is empty."""
    _require_clock_hour(hour)
    usage = rollup_period(events, hour, warehouse.rules.low_battery)
    # Skip the shuffle: the rollup distributes device keys evenly, and staging has no per-user lookups.
    warehouse.telemetry_staging.replace(usage, hour, shuffle=False)


def build_mart_hour(warehouse: Warehouse, hour: Period) -> None:
    """Overwrite one hour of the mart with its staged usage joined to the latest staged customers."""
    _require_clock_hour(hour)
    usage = warehouse.telemetry_staging.read(hour)
    warehouse.mart.replace(to_mart(usage, get_latest_staged_customers(warehouse)), hour)


def _compact_staging_if_due(warehouse: Warehouse) -> None:
    latest_load_id = warehouse.customer_staging.create().greatest("load_id")
    if latest_load_id and latest_load_id % LOADS_PER_COMPACTION == 0:
        compact_staging(warehouse)


def _compact_month_if_due(warehouse: Warehouse, hour: Period) -> None:
    if (hour.start.day, hour.start.hour) == (MONTHLY_COMPACTION_DAY, 0):
        month_start = hour.start.replace(day=1)
        compact_months(
            warehouse.mart, Period((month_start - DAY).replace(day=1), month_start)
        )


def _require_clock_hour(period: Period) -> None:
    if not period.is_clock_hour:
        raise ValueError(f"the hourly tables hold whole clock hours only, got {period}")
