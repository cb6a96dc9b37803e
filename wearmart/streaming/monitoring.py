"""Streaming fleet monitoring: device state, error rates and alerts."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wearmart import schemas
from wearmart.operators.alerts import (
    SILENCE_HOURS,
    build_activity_spans,
    detect_battery_drops,
    get_latest_device_states,
    get_latest_battery_readings,
    get_open_spans,
    detect_inactivity_gaps,
)
from wearmart.operators.enrich import with_customer
from wearmart.schemas import (
    LOW_BATTERY_ALERTS,
    DEVICE_KEY,
    SILENCE_ALERTS,
    TEXT,
    TIME,
    required_fields,
)
from wearmart.scratch import materialize
from wearmart.sources.files import Sources
from wearmart.sources.tables import BatchTable, KeyedTable, VersionedTable
from wearmart.sources.warehouse import Warehouse
from wearmart.streaming.feeds import for_each_batch, job_state_dir
from wearmart.streaming.windows import (
    DEFAULT_LATENESS,
    error_rates_by_country,
    sliding_error_counts,
)

DEVICE_STATE = "device_state"
ERROR_RATES = "error_rates"

_EVENT_SPANS_SCHEMA = StructType(
    required_fields(
        user_id=TEXT, prosthesis_id=TEXT, first_event_ts=TIME, last_event_ts=TIME
    )
)


class _AlertBatchResult(NamedTuple):
    """A batch's alerts and the state to carry over to the next batch."""

    alerts: DataFrame
    memory: DataFrame


def track_devices(warehouse: Warehouse, events: DataFrame) -> DataStreamWriter:
    """Maintain the latest state per device key, even if events arrive out of order.

    Spark's state store holds one entry per key. Each batch emits the full state of every
    updated key, so the upsert is idempotent.
    """
    table = device_state_table(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df)

    writer = for_each_batch(
        get_latest_device_states(events), warehouse, "track_devices", process_batch
    )
    return writer.outputMode("update")


def device_state_table(warehouse: Warehouse) -> KeyedTable:
    """Return the output table of :func:`track_devices`."""
    return KeyedTable(
        warehouse.spark,
        warehouse.location(DEVICE_STATE),
        schemas.DEVICE_STATE,
        DEVICE_KEY,
    )


def watch_error_rates(
    warehouse: Warehouse,
    events: DataFrame,
    sources: Sources,
    lateness: str = DEFAULT_LATENESS,
) -> DataStreamWriter:
    """Append sliding-window error rates per country, using customer data as of window close."""
    table = error_rates_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.write_batch(
            error_rates_by_country(batch_df, sources.customers()), batch_no
        )

    table.create()
    counts_df = sliding_error_counts(events, lateness)
    return for_each_batch(counts_df, warehouse, "watch_error_rates", process_batch)


def error_rates_table(warehouse: Warehouse) -> BatchTable:
    """Return the output table of :func:`watch_error_rates`."""
    return BatchTable(
        warehouse.spark, warehouse.location(ERROR_RATES), schemas.ERROR_RATES
    )


def watch_batteries(
    warehouse: Warehouse, events: DataFrame, sources: Sources
) -> DataStreamWriter:
    """Emit an alert with the user's email when a battery becomes low. Requires time-ordered events."""

    def detect_alerts(batch_df: DataFrame, state_df: DataFrame) -> _AlertBatchResult:
        new_df = batch_df.withColumn("is_new", lit(True))
        combined_df = new_df.unionByName(state_df, allowMissingColumns=True)
        flagged_df = detect_battery_drops(
            combined_df, warehouse.rules.low_battery, with_latest=True
        )
        # Join before materializing to reuse the shuffle that ordered the readings.
        flagged_df = with_customer(flagged_df, sources.customers())
        flagged_df = materialize(
            flagged_df.select(*LOW_BATTERY_ALERTS.names, "is_drop", "is_new"), "drops"
        )
        new_drops_df = flagged_df.filter(col("is_drop") & col("is_new"))
        return _AlertBatchResult(new_drops_df, get_latest_battery_readings(flagged_df))

    readings_df = events.select(*DEVICE_KEY, "event_ts", "event_id", "battery_level")
    alerts_table = low_battery_alerts_table(warehouse)
    return _build_stateful_alert_job(
        warehouse,
        "watch_batteries",
        readings_df,
        detect_alerts,
        readings_df.schema,
        alerts_table,
    )


def low_battery_alerts_table(warehouse: Warehouse) -> BatchTable:
    """Return the output table of :func:`watch_batteries`."""
    return BatchTable(
        warehouse.spark, warehouse.location("low_battery_alerts"), LOW_BATTERY_ALERTS
    )


def watch_silences(
    warehouse: Warehouse, events: DataFrame, silence_hours: int = SILENCE_HOURS
) -> DataStreamWriter:
    """Emit one alert when a device key is inactive for too long. Requires time-ordered events.

    Inactivity is measured against the latest event time across all devices, so alerts fire
    without waiting for the inactive device to report again.
    """

    def detect_alerts(batch_df: DataFrame, state_df: DataFrame) -> _AlertBatchResult:
        spans_df = materialize(
            build_activity_spans(batch_df, silence_hours), "spans"
        ).unionByName(state_df)
        return _AlertBatchResult(
            detect_inactivity_gaps(spans_df, silence_hours),
            get_open_spans(spans_df, silence_hours),
        )

    return _build_stateful_alert_job(
        warehouse,
        "watch_silences",
        events,
        detect_alerts,
        _EVENT_SPANS_SCHEMA,
        silence_alerts_table(warehouse),
    )


def silence_alerts_table(warehouse: Warehouse) -> BatchTable:
    """Return the output table of :func:`watch_silences`."""
    return BatchTable(
        warehouse.spark, warehouse.location("silence_alerts"), SILENCE_ALERTS
    )


def _build_stateful_alert_job(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    detect_alerts: Callable[[DataFrame, DataFrame], _AlertBatchResult],
    state_schema: StructType,
    alerts_table: BatchTable,
) -> DataStreamWriter:
    """Build a writer that detects alerts from each batch and the previous batch's state.

    State is stored in a table with at most one row per device key, versioned by batch. A Python
    stateful operator would route all events for a hot key through one function call; using a
    table lets them be aggregated or split as in any batch job.
    """
    path = f"{job_state_dir(warehouse, job_name)}/memory"
    state_table = VersionedTable(warehouse.spark, path, state_schema)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # State is committed last, so a matching version means the batch was fully processed.
        if state_table.version() != batch_no:
            result = detect_alerts(batch_df, state_table.read())
            alerts_table.write_batch(result.alerts, batch_no)
            state_table.replace(result.memory, batch_no)

    alerts_table.create()
    return for_each_batch(stream_df, warehouse, job_name, process_batch)
