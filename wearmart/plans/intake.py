"""Jobs that load and clean the event table and audit incoming data."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from wearmart.operators.frames import union_all
from wearmart.operators.intake import (
    validate_messages,
    generate_events,
    parse_archive,
    assign_seed_event_counts,
    classify_archive_lines,
    get_valid_messages,
    with_unique_ids,
)
from wearmart.operators.quality import (
    find_incomplete_rows,
    count_nulls,
    find_duplicate_events,
)
from wearmart.periods import ALL_TIME, HourSet, TimestampLike, Period, to_utc
from wearmart.schemas import ARCHIVE, EVENTS, INBOX, TEXT, required_fields
from wearmart.scratch import materialize
from wearmart.session import run_in_parallel
from wearmart.sources.tables import Table
from wearmart.sources.time_table import TimePartitionedTable
from wearmart.sources.warehouse import Warehouse

INBOX_QUARANTINE_TABLE = "telemetry_inbox_quarantine"
ARCHIVE_QUARANTINE_TABLE = "telemetry_archive_quarantine"
ARCHIVE_LEDGER_TABLE = "telemetry_archive_ledger"
RESENT_EVENTS_TABLE = "telemetry_events_resent"
DISTINCT_EVENTS_TABLE = "telemetry_events_distinct"


class LoadedHours(NamedTuple):
    """The event hours in an inbox batch, and the subset containing previously loaded messages."""

    hours: HourSet
    redelivered: HourSet


def copy_events(
    warehouse: Warehouse, events: DataFrame, period: Period = ALL_TIME
) -> None:
    """Overwrite a period of the event table with the source events."""
    warehouse.events.replace(_with_null_message_id(events), period)


def seed_events(
    warehouse: Warehouse, customers: DataFrame, anchor: TimestampLike | None = None
) -> None:
    """Append sample events for every registered device, ending just before ``anchor`` (default: now).

    Not idempotent: each call appends another batch, with ids above the current maximum.
    """
    anchor = to_utc(anchor or datetime.now(UTC))
    events = generate_events(
        assign_seed_event_counts(customers), anchor, _get_max_event_id(warehouse)
    )
    warehouse.events.append(_with_null_message_id(events), shuffle=False)


def load_inbox(warehouse: Warehouse, inbox: DataFrame) -> LoadedHours:
    """Append valid, deduplicated inbox messages to the event table and quarantine invalid ones.

    Events store their ``message_id``, so a rerun, even after a partial failure, appends only the
    missing messages and scans only the batch's event hours to identify them.
    Returns those hours, which must then be rebuilt in the mart.
    """
    event_hours, received_hours = HourSet.of_each(inbox, "event_ts", "received_at")

    def append_new_events() -> HourSet:
        max_event_id = _get_max_event_id(warehouse)
        new_messages = get_valid_messages(inbox)
        incoming = inbox.select("message_id", "event_ts").distinct()
        already_loaded = incoming.join(
            warehouse.events.read(event_hours), "message_id", "left_semi"
        )
        already_loaded = materialize(already_loaded, "known-messages")
        if redelivered_hours := HourSet.of(already_loaded, "event_ts"):
            new_messages = new_messages.join(already_loaded, "message_id", "left_anti")
        warehouse.events.append(
            with_unique_ids(new_messages, "event_id", ["message_id"], max_event_id)
        )
        return redelivered_hours

    def quarantine_invalid() -> None:
        quarantine_messages(warehouse, inbox, received_hours)

    redelivered_hours, _ = run_in_parallel(
        warehouse.spark, append_new_events, quarantine_invalid
    )
    return LoadedHours(event_hours, redelivered_hours)


def quarantine_messages(
    warehouse: Warehouse, inbox: DataFrame, received_hours: HourSet
) -> None:
    """Idempotently quarantine messages from ``received_hours`` that are missing a required value."""
    invalid_messages = validate_messages(inbox).filter(
        col("missing_column").isNotNull()
    )
    inbox_quarantine_table(warehouse).append_new(
        invalid_messages, ["message_id"], received_hours
    )


def inbox_quarantine_table(warehouse: Warehouse) -> TimePartitionedTable:
    """Return the table of inbox messages missing a required value, named in ``missing_column``."""
    schema = StructType(INBOX.fields + required_fields(missing_column=TEXT))
    path = warehouse.location(INBOX_QUARANTINE_TABLE)
    return TimePartitionedTable(
        warehouse.spark, path, schema, "received_at", order=[], grain="month"
    )


def import_archive(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load events from CSV lines, quarantine invalid lines, and return each line's status.

    Existing events are never overwritten, so a rerun finds only duplicates and inserts nothing.
    """
    is_invalid = col("fault").isin("malformed", "incomplete")
    # Parsing is expensive, so materialize the result. Only invalid lines still need their raw text.
    parsed = parse_archive(lines).withColumn(
        "raw_line", when(is_invalid, col("raw_line"))
    )
    parsed = materialize(parsed, "parsed-archive")
    archive_quarantine_table(warehouse).append_new(
        parsed.filter(is_invalid), ["file_name", "line_id"]
    )

    warehouse.events.create()
    ledger = warehouse.publish(
        ARCHIVE_LEDGER_TABLE, classify_archive_lines(parsed, warehouse.events.read())
    )
    warehouse.events.append(
        _with_null_message_id(ledger.filter(col("status") == "loaded"))
    )
    return ledger


def archive_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid archive lines, with file name, raw text, ``fault`` and ``reason``."""
    schema = StructType(ARCHIVE.fields + required_fields(fault=TEXT, reason=TEXT))
    return Table(warehouse.spark, warehouse.location(ARCHIVE_QUARANTINE_TABLE), schema)


def deduplicate_events(
    warehouse: Warehouse, events: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Write a period's deduplicated events and return the resent duplicates that were dropped.

    Duplicates share a timestamp, so processing one period at a time finds them all.
    """
    events = events.filter(period.holds("event_ts"))
    duplicates = warehouse.publish(RESENT_EVENTS_TABLE, find_duplicate_events(events))
    distinct_events = events.join(duplicates, "event_id", "left_anti")
    distinct_events_table(warehouse).replace(distinct_events, period)
    return duplicates


def distinct_events_table(warehouse: Warehouse) -> TimePartitionedTable:
    """Return the table of distinct events written by :func:`deduplicate_events`."""
    return warehouse.event_table(DISTINCT_EVENTS_TABLE, EVENTS)


def audit_required_columns(
    warehouse: Warehouse, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Count the nulls in each named table's required columns.

    Violating rows are written to ``<name>_null_violations`` along with their missing column names.
    """
    write_tasks, null_counts = [], []
    for name, (df, required_columns) in tables.items():
        violations = find_incomplete_rows(df, required_columns)
        write_tasks.append(
            partial(warehouse.publish, f"{name}_null_violations", violations)
        )
        null_counts.append(
            count_nulls(df, required_columns).select(lit(name).alias("table_name"), "*")
        )
    run_in_parallel(warehouse.spark, *write_tasks)
    return union_all(*null_counts)


def _get_max_event_id(warehouse: Warehouse) -> int:
    """Return the maximum stored event id, or 0 if there is no positive id."""
    warehouse.events.create()
    return max(warehouse.events.greatest("event_id") or 0, 0)


def _with_null_message_id(events: DataFrame) -> DataFrame:
    return events.withColumn("message_id", lit(None).cast("long"))
