"""Temporary warehouses for the predefined queries."""

from wearmart.plans.maintenance import backfill
from wearmart.rules import Rules
from wearmart.scratch import scratch_path
from wearmart.sources.files import FileSources
from wearmart.sources.warehouse import Warehouse


def create_warehouse(sources: FileSources, rules: Rules = Rules()) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(
        sources.spark, scratch_path(sources.spark, "warehouse"), rules=rules
    )


def create_backfilled_warehouse(sources: FileSources) -> Warehouse:
    """Create a warehouse and backfill its mart from all events."""
    warehouse = create_warehouse(sources)
    backfill(warehouse.mart, sources.events(), sources.customers())
    return warehouse
