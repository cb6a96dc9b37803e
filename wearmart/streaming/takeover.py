"""Incrementally update an existing warehouse's events, customers and mart from live streams.

Uploads and customer changes both update mart rows, and a table allows only one writer at a time.
The two streams are therefore unioned into a single query with one checkpoint. Each micro-batch may
contain rows from either or both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wearmart.functions.time import bucket_start, hour_key
from wearmart.operators.enrich import select_customer_attributes, to_mart
from wearmart.operators.intake import get_valid_messages
from wearmart.operators.rollup import rollup_hours
from wearmart.periods import ALL_TIME, HourSet, Period
from wearmart.plans.customers import apply_change_batches
from wearmart.plans.intake import load_inbox
from wearmart.plans.maintenance import compact_months
from wearmart.schemas import (
    CRM_COLUMNS,
    HOURLY_KEY,
    HOURLY_USAGE,
    LONG,
    DEVICE_KEY,
    required_fields,
)
from wearmart.scratch import materialize
from wearmart.session import run_in_parallel
from wearmart.sources.hourly_table import HourlyTable
from wearmart.sources.tables import CHANGES_PER_COMPACTION, VersionedTable
from wearmart.sources.warehouse import WarehouseSources, Warehouse
from wearmart.streaming.feeds import for_each_batch, job_state_dir
from wearmart.streaming.mart import MissingReadingsError

JOB = "maintain_warehouse"

_COUNT = "telemetry_events_count"
_LAST_APPLIED = StructType(required_fields(batch_id=LONG))


def maintain_warehouse(
    warehouse: Warehouse, inbox: DataFrame, changes: DataFrame
) -> DataStreamWriter:
    """Ingest uploads as events, apply customer changes, and upsert the affected mart rows.

    Uploads may be out of order, arbitrarily late or duplicated. Change batches must arrive complete
    and in order; redelivered batches are skipped. Invalid messages and rejected batches are stored
    with their rejection reason. Only rows that differ from the stored ones are upserted, so a
    replay is idempotent: it completes an interrupted attempt and otherwise changes nothing.

    The warehouse must contain the customers and events that its mart was built from. Otherwise the
    job fails before it writes anything.
    """
    sources = WarehouseSources(warehouse)
    mart = warehouse.mart
    path = f"{job_state_dir(warehouse, JOB)}/last_applied"
    last_applied_table = VersionedTable(warehouse.spark, path, _LAST_APPLIED)

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id == 0:
            _validate_mart_sources(warehouse)
        uploads_df = _part(batch_df, "upload")
        changes_df = _filter_unapplied_changes(
            _part(batch_df, "write"), last_applied_table
        )
        # Safe in parallel: ingestion depends only on the mart's counts, which customer changes never modify.
        updated_usage_df, has_changes = run_in_parallel(
            warehouse.spark,
            lambda: _ingest_uploads(warehouse, uploads_df),
            lambda: _apply_customer_changes(warehouse, changes_df),
        )
        updates_df = to_mart(
            updated_usage_df, sources.customers(), mart.rules.null_text
        )
        mart.revise(
            updates_df, HourSet.of(updated_usage_df, "period_start"), shuffle=False
        )
        if has_changes:
            last_applied_table.replace(
                changes_df.agg(F.max("batch_id").alias("batch_id"))
            )
        if (micro_batch_id + 1) % CHANGES_PER_COMPACTION == 0:
            _compact_revised_months(mart)

    combined_df = inbox.select(struct(*inbox.columns).alias("upload")).unionByName(
        changes.select(struct(*changes.columns).alias("write")),
        allowMissingColumns=True,
    )
    return for_each_batch(combined_df, warehouse, JOB, process_batch)


def _ingest_uploads(warehouse: Warehouse, uploads_df: DataFrame) -> DataFrame:
    """Store the uploads and return recomputed usage for mart rows that do not include them yet."""
    hours, redelivered_hours = load_inbox(warehouse, uploads_df)
    keys_df = get_valid_messages(uploads_df).select(
        bucket_start("event_ts").alias("period_start"), *DEVICE_KEY
    )
    affected_keys_df = materialize(keys_df.distinct(), "touched")
    usage_df = rollup_hours(warehouse.events.read(hours), warehouse.rules.low_battery)
    usage_df = usage_df.join(affected_keys_df, HOURLY_KEY, "left_semi")
    # Only redelivered messages can already be counted in the mart.
    if redelivered_hours:
        existing_df = warehouse.mart.read(redelivered_hours).join(
            affected_keys_df, HOURLY_KEY, "left_semi"
        )
        # Events are append-only, so a matching count means the row's metrics are up to date.
        usage_df = usage_df.join(existing_df, [*HOURLY_KEY, _COUNT], "left_anti")
    return materialize(usage_df, "recounted")


def _apply_customer_changes(warehouse: Warehouse, changes_df: DataFrame) -> bool:
    """Apply customer changes and update stale attributes in the affected devices' mart rows.

    Returns whether the input contained any changes.
    """
    if changes_df.isEmpty():
        return False
    apply_change_batches(warehouse, changes_df)
    attributes = struct(*CRM_COLUMNS)
    changed_customers_df = warehouse.customers.read().join(
        changes_df.select(DEVICE_KEY).distinct(), DEVICE_KEY, "left_semi"
    )
    current_df = select_customer_attributes(
        changed_customers_df, warehouse.rules.null_text
    ).select(*DEVICE_KEY, attributes.alias("now"))
    current_df = materialize(current_df, "written")
    if not current_df.isEmpty():
        stale_df = warehouse.mart.read_pairs(current_df).filter(
            attributes != col("now")
        )
        updates_df = stale_df.select(*HOURLY_USAGE.names, "now.*")
        warehouse.mart.revise(updates_df, ALL_TIME, shuffle=False)
    return True


def _part(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract one stream's rows, materialized so downstream steps do not reread both sources."""
    return materialize(batch_df.filter(col(name).isNotNull()).select(f"{name}.*"), name)


def _filter_unapplied_changes(
    changes_df: DataFrame, last_applied_table: VersionedTable
) -> DataFrame:
    last_applied = last_applied_table.read().first()
    return (
        changes_df
        if last_applied is None
        else changes_df.filter(col("batch_id") > last_applied.batch_id)
    )


def _compact_revised_months(mart: HourlyTable) -> None:
    """Compact revisions by month, since a change affects hours across a customer's entire history."""
    if hours := mart.revised_hours():
        compact_months(mart, Period(start=hours.starts[0].replace(day=1, hour=0)))


def _validate_mart_sources(warehouse: Warehouse) -> None:
    """Check that the source tables exist and no hour has fewer events than the mart counts.

    Mart rows are recomputed from these tables, so incomplete sources would cause data loss.
    """
    sources = WarehouseSources(warehouse)
    sources.customers()
    events_df = sources.events()
    if warehouse.events.grain == "hour":
        event_counts_df = warehouse.events.partition_sizes()
    else:
        event_counts_df = events_df.groupBy(
            hour_key(col("event_ts")).alias("period_hour")
        ).count()
    mart_counts_df = (
        warehouse.mart.read().groupBy("period_start").agg(F.sum(_COUNT).alias(_COUNT))
    )
    mart_counts_df = mart_counts_df.withColumn(
        "period_hour", hour_key(col("period_start"))
    )
    # A join runs in its left side's session, which here is the one that reads counts from file footers.
    joined_df = event_counts_df.join(mart_counts_df, "period_hour", "right").fillna(
        0, ["count"]
    )
    if num_incomplete_hours := joined_df.filter(col("count") < col(_COUNT)).count():
        raise MissingReadingsError(
            f"the event table has too few events for {num_incomplete_hours} hours of the mart"
        )
