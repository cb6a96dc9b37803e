"""Commands that build, repair and validate the mart."""

from wearmart.cli.commands import (
    BOUNDED_RANGE_OPTIONS,
    DATABASES_OPTION,
    HOUR_OPTION,
    RANGE_OPTIONS,
    SOURCE_FILES_OPTION,
    SOURCES_OPTION,
    WAREHOUSE_OPTIONS,
    CommandGroup,
    Run,
    load_database_table,
)
from wearmart.operators.intake import get_valid_messages
from wearmart.operators.quality import reconcile_mart
from wearmart.periods import HourSet
from wearmart.plans import maintenance, serving, summaries
from wearmart.plans.refresh import refresh_hour
from wearmart.streaming.mart import deferred_usage_table

commands = CommandGroup()

_DISCREPANCIES = "mart_discrepancies"


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, HOUR_OPTION)
def refresh(run: Run) -> None:
    """Run the refresh job for one hour with exclusive write access to the warehouse."""
    refresh_hour(run.warehouse, run.sources, run.hour)


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, *RANGE_OPTIONS, exclusive=True)
def backfill(run: Run) -> None:
    """Build or rebuild a range of hours in the mart (all hours by default)."""
    events_df = run.sources.events(run.period)
    maintenance.backfill(
        run.warehouse.mart, events_df, run.sources.customers(), run.period
    )


@commands.add(*WAREHOUSE_OPTIONS, SOURCE_FILES_OPTION, *RANGE_OPTIONS, exclusive=True)
def catch_up(run: Run) -> None:
    """Backfill hours that have events but no successful run in the scheduler log."""
    files = run.files
    maintenance.catch_up(
        run.warehouse.mart,
        files.events(),
        files.customers(),
        files.refresh_runs(),
        run.period,
    )


@commands.add(*WAREHOUSE_OPTIONS, SOURCE_FILES_OPTION, exclusive=True)
def restore(run: Run) -> None:
    """Restore the mart from the run log, using the customer snapshot from each hour's last run."""
    files = run.files
    maintenance.restore_from_run_log(
        run.warehouse.mart,
        files.events(),
        files.customer_snapshots(),
        files.refresh_runs(),
    )


@commands.add(*WAREHOUSE_OPTIONS, SOURCE_FILES_OPTION, exclusive=True)
def repair_late(run: Run) -> None:
    """Rebuild the hours affected by late-arriving readings in the inbox."""
    files = run.files
    late_messages_df = get_valid_messages(files.inbox())
    maintenance.repair_late_hours(
        run.warehouse.mart, files.events(), late_messages_df, files.customers()
    )


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, exclusive=True)
def repair_held_back(run: Run) -> None:
    """Rebuild existing mart hours for which the streaming job deferred additional events."""
    if deferred_hours := HourSet.of(
        deferred_usage_table(run.warehouse).read(), "period_start"
    ):
        events_df = run.sources.events(deferred_hours.span())
        maintenance.rebuild_hours(
            run.warehouse.mart, events_df, run.sources.customers(), deferred_hours
        )


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, exclusive=True)
def restate(run: Run) -> None:
    """Update existing mart rows with current customer details."""
    maintenance.restate_customers(run.warehouse.mart, run.sources.customers())


@commands.add(*WAREHOUSE_OPTIONS, *BOUNDED_RANGE_OPTIONS, exclusive=True)
def delete_window(run: Run) -> None:
    """Delete mart rows whose period start and end exactly match the given range."""
    maintenance.delete_window(run.warehouse.mart, run.period)


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, *RANGE_OPTIONS)
def reconcile(run: Run) -> None:
    """Reconcile the mart with source events and fail if any hour in the range differs."""
    reconciliation_df = reconcile_mart(
        run.warehouse.mart.read(run.period), run.sources.events(run.period)
    )
    discrepancies_df = run.warehouse.publish(
        _DISCREPANCIES, reconciliation_df.filter(~reconciliation_df.consistent)
    )
    if count := discrepancies_df.count():
        raise SystemExit(
            f"{count} hours differ; see {run.warehouse.location(_DISCREPANCIES)}"
        )


@commands.add(*WAREHOUSE_OPTIONS, *RANGE_OPTIONS, exclusive=True)
def compact_mart(run: Run) -> None:
    """Compact whole months of the mart (all by default) to speed up per-user reads."""
    maintenance.compact_months(run.warehouse.mart, run.period)


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, *RANGE_OPTIONS, exclusive=True)
def refresh_daily(run: Run) -> None:
    """Rebuild whole days of the daily mart and the daily user summaries."""
    events_df = run.sources.events(run.period)
    summaries.refresh_daily_mart(
        run.warehouse, events_df, run.sources.customers(), run.period
    )
    summaries.refresh_user_summaries(run.warehouse, events_df, run.period)


@commands.add(
    *WAREHOUSE_OPTIONS, DATABASES_OPTION, *BOUNDED_RANGE_OPTIONS, exclusive=True
)
def copy_to_database(run: Run) -> None:
    """Overwrite a range of hours in the serving database's mart table."""
    target_table = load_database_table(run.options.databases, "mart")
    serving.copy_to_database(run.warehouse, target_table, run.period)
