"""Commands that load and maintain the warehouse event and customer tables."""

from wearmart.cli.commands import (
    BOUNDED_RANGE_OPTIONS,
    DATABASES_OPTION,
    RANGE_OPTIONS,
    SOURCE_FILES_OPTION,
    SOURCES_OPTION,
    WAREHOUSE_OPTIONS,
    CommandGroup,
    Option,
    Run,
    load_database_table,
    time_option,
)
from wearmart.plans import customers, intake
from wearmart.plans.extract import extract_customers, extract_events
from wearmart.plans.maintenance import rebuild_hours
from wearmart.sources.warehouse import WarehouseSources

commands = CommandGroup()

_OUTSIDE_SOURCES = Option(
    "--sources",
    required=True,
    help="folder of source tables, or .json file of databases",
)
_ANCHOR = time_option("--anchor", "when the sample events end, by default now")
_REPAIR = Option(
    "--repair", action="store_true", help="also rebuild their hours in the mart"
)


@commands.add(*WAREHOUSE_OPTIONS, _OUTSIDE_SOURCES, _ANCHOR, exclusive=True)
def seed(run: Run) -> None:
    """Seed a new environment with customers and sample events for their devices."""
    customers.upsert_customers(run.warehouse, run.sources.customers())
    intake.seed_events(
        run.warehouse, run.warehouse.customers.read(), run.options.anchor
    )


@commands.add(*WAREHOUSE_OPTIONS, _OUTSIDE_SOURCES, *RANGE_OPTIONS, exclusive=True)
def copy_sources(run: Run) -> None:
    """Overwrite the warehouse customers and a time range of events with the source data."""
    customers.copy_customers(run.warehouse, run.sources.customers())
    intake.copy_events(run.warehouse, run.sources.events(run.period), run.period)


@commands.add(
    *WAREHOUSE_OPTIONS, DATABASES_OPTION, *BOUNDED_RANGE_OPTIONS, exclusive=True
)
def extract(run: Run) -> None:
    """Extract customers and a time range of events from the source databases into files."""
    config_path = run.options.databases
    extract_customers(run.warehouse, load_database_table(config_path, "customers"))
    extract_events(
        run.warehouse, load_database_table(config_path, "events"), run.period
    )


@commands.add(*WAREHOUSE_OPTIONS, SOURCE_FILES_OPTION, _REPAIR, exclusive=True)
def load_inbox(run: Run) -> None:
    """Append uploaded readings to the warehouse event table."""
    warehouse = run.warehouse
    affected_hours = intake.load_inbox(warehouse, run.files.inbox()).hours
    if run.options.repair:
        customers_df = WarehouseSources(warehouse).customers()
        rebuild_hours(
            warehouse.mart,
            warehouse.events.read(affected_hours),
            customers_df,
            affected_hours,
        )


@commands.add(*WAREHOUSE_OPTIONS, SOURCE_FILES_OPTION, exclusive=True)
def import_archive(run: Run) -> None:
    """Import events from CSV exports into the warehouse event table."""
    intake.import_archive(run.warehouse, run.files.archive())


@commands.add(*WAREHOUSE_OPTIONS, SOURCES_OPTION, *RANGE_OPTIONS, exclusive=True)
def drop_resent(run: Run) -> None:
    """Deduplicate resent device events in a time range and store the result."""
    intake.deduplicate_events(run.warehouse, run.sources.events(run.period), run.period)


@commands.add(*WAREHOUSE_OPTIONS, SOURCE_FILES_OPTION, exclusive=True)
def apply_changes(run: Run) -> None:
    """Upsert pending customer changes into the warehouse customer table."""
    customers.apply_change_batches(run.warehouse, run.files.customer_changes())


@commands.add(*WAREHOUSE_OPTIONS, exclusive=True)
def compact_staging(run: Run) -> None:
    """Compact the customer staging table to the latest version of each record."""
    customers.compact_staging(run.warehouse)
