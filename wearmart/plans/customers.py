"""Jobs that maintain the customer table and its staged snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wearmart.operators.customers import (
    build_scd2_history,
    get_latest_writes,
    get_latest_versions,
    to_staging,
    with_default_updated_at,
    with_rejection_reason,
)
from wearmart.operators.frames import conform_to_schema
from wearmart.operators.quality import find_incomplete_rows, find_duplicate_keys
from wearmart.schemas import (
    CUSTOMER_CHANGES,
    DEVICE_KEY,
    REQUIRED_CUSTOMER_COLUMNS,
    STORED_CUSTOMERS,
    TEXT,
    required_fields,
)
from wearmart.scratch import materialize, scratch_scope
from wearmart.sources.tables import Table, single_partition
from wearmart.sources.warehouse import Warehouse

REJECTED_CHANGES_TABLE = "crm_refused_changes"
CUSTOMER_HISTORY_TABLE = "crm_history"


def upsert_customers(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert a batch of customer records, or raise ``ValueError`` without writing if it is invalid.

    A missing ``updated_at`` defaults to the current time.
    """
    if not find_incomplete_rows(records, REQUIRED_CUSTOMER_COLUMNS).isEmpty():
        raise ValueError(f"every customer record needs {REQUIRED_CUSTOMER_COLUMNS}")
    if not find_duplicate_keys(records, DEVICE_KEY).isEmpty():
        raise ValueError("a batch may write each user and prosthesis only once")
    warehouse.customers.merge(_to_stored_schema(with_default_updated_at(records)))


def copy_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Overwrite the warehouse customer table with the source table."""
    warehouse.customers.replace(_to_stored_schema(customers))


def apply_change_batches(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert change batches in order, with last-write-wins semantics.

    A batch with a missing required value or a duplicate user-device key is rejected in full and
    stored with its rejection reason. Accepted changes are applied atomically, and the job is
    idempotent.
    """
    with scratch_scope(warehouse.spark):
        validated_df = materialize(with_rejection_reason(changes), "checked-changes")
        is_rejected = col("reason").isNotNull()
        rejected_changes_table(warehouse).append_new(
            validated_df.filter(is_rejected), ["change_id"]
        )
        warehouse.customers.merge(get_latest_writes(validated_df.filter(~is_rejected)))


def rejected_changes_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected changes, each with its batch's rejection ``reason``."""
    schema = StructType(CUSTOMER_CHANGES.fields + required_fields(reason=TEXT))
    return Table(
        warehouse.spark,
        warehouse.location(REJECTED_CHANGES_TABLE),
        schema,
        single_partition(),
    )


def restore_staging(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Overwrite customer staging with the given historical snapshots."""
    warehouse.customer_staging.replace(to_staging(snapshots))


def get_latest_staged_customers(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each staged record without compacting the table."""
    return get_latest_versions(warehouse.customer_staging.read())


def compact_staging(warehouse: Warehouse) -> None:
    """Deduplicate customer staging, keeping the latest version of each record.

    Every hourly run appends a full snapshot, so without this the mart build slows down over time.
    """
    warehouse.customer_staging.replace(get_latest_staged_customers(warehouse))


def publish_history(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Publish and return the SCD Type 2 customer history with its validity ranges."""
    return warehouse.publish(CUSTOMER_HISTORY_TABLE, build_scd2_history(snapshots))


def _to_stored_schema(records: DataFrame) -> DataFrame:
    return conform_to_schema(
        records.withColumn("last_change_id", lit(None)), STORED_CUSTOMERS
    )
