"""Register warehouse tables as Spark SQL temporary views."""

from pyspark.sql import DataFrame

from wearmart.periods import ALL_TIME, Period
from wearmart.plans.customers import get_latest_staged_customers
from wearmart.sources import warehouse as names
from wearmart.sources.time_table import TimePartitionedTable
from wearmart.sources.warehouse import Warehouse

LATEST_STAGED_CUSTOMERS_VIEW = "stg_crm_users_latest"


def create_views(warehouse: Warehouse, period: Period = ALL_TIME) -> list[str]:
    """Create a temporary view of each table's current state and return the view names.

    Time-partitioned tables are restricted to ``period`` to avoid listing their other partitions.
    """
    views: dict[str, DataFrame] = {
        names.CUSTOMERS: warehouse.customers.read(),
        names.CUSTOMER_STAGING: warehouse.customer_staging.read(),
        LATEST_STAGED_CUSTOMERS_VIEW: get_latest_staged_customers(warehouse),
    }
    partitioned_tables: dict[str, TimePartitionedTable] = {
        names.EVENTS: warehouse.events,
        names.TELEMETRY_STAGING: warehouse.telemetry_staging,
        warehouse.mart_name: warehouse.mart,
    }
    views |= {
        name: table.read(period)
        for name, table in partitioned_tables.items()
        if table.exists()
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
