"""Streaming jobs that incrementally update the hourly tables, accounting for existing rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wearmart.functions.metrics import merge_partials
from wearmart.operators.enrich import to_mart
from wearmart.operators.frames import latest_per_key, create_empty_df, union_all
from wearmart.operators.rollup import (
    combine_partials,
    compute_hourly_partials,
    reconstruct_partials,
)
from wearmart.periods import HourSet
from wearmart.schemas import (
    HOURLY_KEY,
    HOURLY_PARTIALS,
    HOURLY_USAGE,
    LONG,
    DEVICE_KEY,
    required_fields,
)
from wearmart.scratch import materialize
from wearmart.sources.files import Sources
from wearmart.sources.hourly_table import HourlyTable
from wearmart.sources.tables import CHANGES_PER_COMPACTION, BatchTable
from wearmart.sources.time_table import TimePartitionedTable
from wearmart.sources.warehouse import Warehouse
from wearmart.streaming.feeds import for_each_batch, job_state_dir
from wearmart.streaming.windows import DEFAULT_LATENESS, aggregate_closed_hours

STAGING_JOB = "stage_closed_hours"
MART_JOB = "maintain_mart"

_BATCH_PARTIALS = StructType(HOURLY_PARTIALS.fields + required_fields(batch_no=LONG))
_COUNT = "telemetry_events_count"
_COUNTED_KEY = [*HOURLY_KEY, _COUNT]


class MissingReadingsError(RuntimeError):
    """Raised when a row cannot be updated because the source events for its averages are missing."""


def stage_closed_hours(
    warehouse: Warehouse, events: DataFrame, lateness: str = DEFAULT_LATENESS
) -> DataStreamWriter:
    """Append each closed hourly window to telemetry staging; see :func:`deferred_usage_table`."""
    table = warehouse.telemetry_staging
    return _append_closed_hours(
        warehouse, STAGING_JOB, events, lateness, table, lambda usage: usage
    )


def maintain_mart(
    warehouse: Warehouse,
    events: DataFrame,
    sources: Sources,
    lateness: str = DEFAULT_LATENESS,
) -> DataStreamWriter:
    """Enrich each closed hourly window with current customer data and append it to the mart.

    Hours already in the mart are never overwritten; see :func:`deferred_usage_table`.
    """

    def enrich(usage: DataFrame) -> DataFrame:
        return to_mart(usage, sources.customers(), warehouse.rules.null_text)

    return _append_closed_hours(
        warehouse, MART_JOB, events, lateness, warehouse.mart, enrich
    )


def deferred_usage_table(warehouse: Warehouse, job: str = MART_JOB) -> BatchTable:
    """Return the table of streamed usage for hours that another job had already written.

    This usage may cover just one late event, so these hours must be rebuilt from all events.
    """
    return BatchTable(
        warehouse.spark, f"{job_state_dir(warehouse, job)}/held_back", HOURLY_USAGE
    )


def correct_mart(
    warehouse: Warehouse, events: DataFrame, sources: Sources
) -> DataStreamWriter:
    """Upsert the mart rows affected by incoming events, however late those events arrive.

    Windows never close, so Spark's state store would grow unbounded. Instead, each batch persists
    the updated partial aggregates (counts and sums) for the affected rows. Partials for rows
    written by another job are reconstructed from source events; if those are missing, the batch
    fails without making changes. The stream must contain only events not yet counted in the mart.
    """
    job = "correct_mart"
    mart = warehouse.mart
    rules = warehouse.rules
    path = f"{job_state_dir(warehouse, job)}/totals"
    totals = TimePartitionedTable(
        warehouse.spark, path, _BATCH_PARTIALS, "period_start", HOURLY_KEY, "day"
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        new_partials = materialize(
            compute_hourly_partials(batch, rules.low_battery), "partials"
        )
        hours = HourSet.of(new_partials, "period_start")
        is_current_batch = col("batch_no") == batch_no
        # Totals are persisted before the mart is updated, so a replay does not double-count.
        known = totals.read(hours)
        if not (already_applied := known.filter(is_current_batch)).isEmpty():
            new_partials = new_partials.join(already_applied, HOURLY_KEY, "left_anti")
        stored = (
            mart.read(hours)
            .join(new_partials, HOURLY_KEY, "left_semi")
            .select(_COUNTED_KEY)
        )
        previous_partials = _resolve_partial_aggregates(
            stored, known, sources, rules.low_battery
        )
        # Range-partition once so the aggregation and the totals file layout share one shuffle.
        partitioned = union_all(new_partials, previous_partials).repartitionByRange(
            *HOURLY_KEY
        )
        merged = partitioned.groupBy(HOURLY_KEY).agg(*merge_partials())
        totals.append(
            merged.withColumn("batch_no", lit(batch_no).cast("long")), shuffle=False
        )
        # The final aggregation, the customer join and the write share a second shuffle.
        updated_usage = combine_partials(
            totals.read(hours).filter(is_current_batch).repartition(*DEVICE_KEY)
        )
        mart.revise(
            to_mart(updated_usage, sources.customers(), rules.null_text),
            hours,
            shuffle=False,
        )
        if (batch_no + 1) % CHANGES_PER_COMPACTION == 0:
            compacted = mart.settle()
            totals.replace(
                latest_per_key(totals.read(compacted), HOURLY_KEY, ["batch_no"]),
                compacted,
            )

    totals.create()
    mart.create()
    return for_each_batch(events, warehouse, job, process_batch)


def _append_closed_hours(
    warehouse: Warehouse,
    job: str,
    events: DataFrame,
    lateness: str,
    table: HourlyTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Append closed hourly windows to ``table``, deferring hours it already contains.

    A window closes for all device keys in a single micro-batch, so only a replay emits it again.
    """
    deferred = deferred_usage_table(warehouse, job)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        usage = materialize(batch, "closed-hours")
        if not (hours := HourSet.of(usage, "period_start")):
            return
        # Check for existing hours only on the first attempt; a replay would also see its own writes.
        if not deferred.has_batch(batch_no):
            existing_hours = HourSet.of(table.read(hours), "period_start")
            deferred.write_batch(
                usage.filter(existing_hours.holds("period_start")), batch_no
            )
        table.replace(
            transform(usage),
            hours - HourSet.of(deferred.batch(batch_no), "period_start"),
        )

    table.create()
    deferred.create()
    closed_usage = aggregate_closed_hours(events, lateness, warehouse.rules.low_battery)
    return for_each_batch(closed_usage, warehouse, job, process_batch)


def _resolve_partial_aggregates(
    stored: DataFrame, known: DataFrame, sources: Sources, low_battery: int
) -> DataFrame:
    """Return the partial aggregates (counts and sums) for the stored rows.

    Reuse the stream's partials where event counts match; otherwise rebuild them from source events.
    """
    latest_partials = latest_per_key(known, HOURLY_KEY, ["batch_no"])
    # Compare counts after the join; adding them to the join key would reshuffle both sides.
    stored_counts = stored.withColumnRenamed(_COUNT, "stored_count")
    joined = materialize(
        stored_counts.join(latest_partials, HOURLY_KEY, "left"), "matched"
    )
    counts_match = col(_COUNT).eqNullSafe(col("stored_count"))
    unmatched = joined.filter(~counts_match).select(
        *HOURLY_KEY, col("stored_count").alias(_COUNT)
    )
    recovered = create_empty_df(stored.sparkSession, HOURLY_PARTIALS)
    if hours := HourSet.of(unmatched, "period_start"):
        events = sources.events(hours.span()).filter(hours.may_hold("event_ts"))
        recovered = materialize(
            reconstruct_partials(events, unmatched, low_battery), "recovered"
        )
        if missing_count := unmatched.join(
            recovered, _COUNTED_KEY, "left_anti"
        ).count():
            raise MissingReadingsError(
                f"the source has too few events for {missing_count} stored rows"
            )
    return union_all(
        joined.filter(counts_match).select(HOURLY_PARTIALS.names), recovered
    )
