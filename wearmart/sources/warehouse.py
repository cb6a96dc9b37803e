"""Table names, schemas and storage layouts for a warehouse environment."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wearmart import schemas
from wearmart.folders import Folder
from wearmart.periods import ALL_TIME, Period
from wearmart.rules import Rules
from wearmart.schemas import DEVICE_KEY
from wearmart.sources.hourly_table import HourlyTable
from wearmart.sources.tables import PARTITION_COLUMN, KeyedTable, VersionedTable
from wearmart.sources.time_table import TimePartitionedTable

# Table names.
EVENTS = "telemetry_events"
CUSTOMERS = "crm_users"
CUSTOMER_STAGING = "stg_crm_users"
TELEMETRY_STAGING = "stg_telemetry_hourly"
MART = "report_mart_user_telemetry_hourly"


@dataclass(frozen=True)
class Warehouse:
    """A catalog of tables, each stored at ``root/<name>`` unless overridden in ``locations``."""

    spark: SparkSession
    root: str
    mart_name: str = MART
    rules: Rules = Rules()
    locations: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the storage path of a table."""
        return self.locations.get(name, f"{self.root.rstrip('/')}/{name}")

    @cached_property
    def events(self) -> TimePartitionedTable:
        """Raw telemetry events."""
        return self.event_table(EVENTS)

    @cached_property
    def customers(self) -> KeyedTable:
        """Current customer records, one per device key."""
        return KeyedTable(
            self.spark, self.location(CUSTOMERS), schemas.STORED_CUSTOMERS, DEVICE_KEY
        )

    @cached_property
    def customer_staging(self) -> VersionedTable:
        """Full customer snapshots, one partition per load."""
        return VersionedTable(
            self.spark,
            self.location(CUSTOMER_STAGING),
            schemas.CUSTOMER_STAGING,
            partitions={"load_id": col("load_id")},
        )

    @cached_property
    def telemetry_staging(self) -> HourlyTable:
        """Hourly usage without customer details."""
        return self.hourly_table(TELEMETRY_STAGING, schemas.HOURLY_USAGE)

    @cached_property
    def mart(self) -> HourlyTable:
        """Reporting mart of hourly usage enriched with customer details."""
        return self.hourly_table(self.mart_name, schemas.MART)

    def hourly_table(self, name: str, schema: StructType) -> HourlyTable:
        """Return the hourly table with the given name and schema."""
        return HourlyTable(self.spark, self.location(name), schema, self.rules)

    def event_table(
        self, name: str, schema: StructType = schemas.STORED_EVENTS
    ) -> TimePartitionedTable:
        """Return an event table, sorted by event time for efficient hourly reads."""
        sort_columns = ["event_ts", "event_id"]
        return TimePartitionedTable(
            self.spark, self.location(name), schema, "event_ts", sort_columns
        )

    def create_reporting_tables(self) -> None:
        """Create both staging tables and the mart if they do not exist."""
        self.customer_staging.create()
        self.telemetry_staging.create()
        self.mart.create()

    def versioned(
        self, name: str, schema: StructType, **table_options
    ) -> VersionedTable:
        """Return a versioned table that cleans up old versions written through this instance."""
        folder = self._folders.setdefault(name, Folder(self.spark, self.location(name)))
        return VersionedTable(self.spark, folder, schema, **table_options)

    def publish(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Write a job's full output as a new table version and read it back."""
        table = self.versioned(name, df.schema, **table_options)
        table.replace(df)
        return table.read()

    def published_version(self, name: str) -> int | None:
        """Return a table's current version number, or None if it has not been published."""
        return self.versioned(name, StructType()).version()

    def published(self, name: str) -> DataFrame:
        """Read the current version written by :meth:`publish`, including its partition columns."""
        if self.published_version(name) is None:
            raise FileNotFoundError(f"nothing is published at {self.location(name)}")
        current_table = self.versioned(name, StructType()).create()
        return self.spark.read.parquet(current_table.path).drop(PARTITION_COLUMN)

    @cached_property
    def _folders(self) -> dict[str, Folder]:
        return {}


@dataclass(frozen=True)
class WarehouseSources:
    """Sources for the hourly job, backed by the warehouse's event and customer tables."""

    warehouse: Warehouse

    def events(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the events in ``period``."""
        return self.warehouse.events.read(period).select(schemas.EVENTS.names)

    def customers(self) -> DataFrame:
        """Read the current snapshot of the customer table."""
        # Treating a missing table as empty would make every user appear deleted.
        if self.warehouse.customers.version() is None:
            raise FileNotFoundError(
                f"there is no table at {self.warehouse.location(CUSTOMERS)}"
            )
        return self.warehouse.customers.read().select(schemas.CUSTOMERS.names)
