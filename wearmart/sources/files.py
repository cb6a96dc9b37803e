"""Readers for Parquet source tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearmart import schemas
from wearmart.periods import ALL_TIME, Period


class Sources(Protocol):
    """Inputs to the hourly job, backed by files, databases or warehouse tables."""

    def events(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the telemetry events in a period."""

    def customers(self) -> DataFrame:
        """Read the current customer table in full."""


@dataclass(frozen=True)
class FileSources:
    """Reads each source table from ``<folder>/<table>.parquet`` using its declared schema."""

    spark: SparkSession
    folder: str

    def events(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the telemetry events in a period."""
        return self._read("telemetry_events", schemas.EVENTS).filter(
            period.holds("event_ts")
        )

    def inbox(self) -> DataFrame:
        """Read unvalidated messages from the upload gateway."""
        return self._read("telemetry_inbox", schemas.INBOX)

    def archive(self) -> DataFrame:
        """Read raw lines from CSV exports of historical events."""
        return self._read("telemetry_archive", schemas.ARCHIVE)

    def customers(self) -> DataFrame:
        """Read the current customer table in full."""
        return self._read("crm_users", schemas.CUSTOMERS)

    def customer_snapshots(self) -> DataFrame:
        """Read historical full snapshots of the customer table."""
        return self._read("crm_snapshots", schemas.CUSTOMER_SNAPSHOTS)

    def customer_changes(self) -> DataFrame:
        """Read pending, unvalidated changes to the customer table."""
        return self._read("crm_changes", schemas.CUSTOMER_CHANGES)

    def report_requests(self) -> DataFrame:
        """Read report requests, with the claims from their already verified tokens."""
        return self._read("report_requests", schemas.REPORT_REQUESTS)

    def refresh_runs(self) -> DataFrame:
        """Read the scheduler's run log for the hourly job."""
        return self._read("refresh_runs", schemas.REFRESH_RUNS)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
