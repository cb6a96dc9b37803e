"""Streaming ingestion of uploaded messages and customer changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wearmart.operators.intake import get_valid_messages
from wearmart.periods import HourSet
from wearmart.plans.customers import apply_change_batches
from wearmart.plans.intake import inbox_quarantine_table, quarantine_messages
from wearmart.schemas import INBOX
from wearmart.session import run_in_parallel
from wearmart.sources.time_table import TimePartitionedTable
from wearmart.sources.warehouse import Warehouse
from wearmart.streaming.feeds import for_each_batch

ACCEPTED_MESSAGES = "telemetry_inbox_accepted"


def ingest_messages(warehouse: Warehouse, inbox: DataFrame) -> DataStreamWriter:
    """Write each uploaded message exactly once, to either the accepted or the quarantine table.

    Duplicates can arrive arbitrarily late, so watermark-based deduplication is unsafe. A duplicate
    has the same ``received_at`` as the original, so each batch only needs to be deduplicated
    against existing rows from the same hours. This also makes batch replays idempotent.
    """
    accepted_table = accepted_messages_table(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        received_hours = HourSet.of(batch_df, "received_at")
        run_in_parallel(
            warehouse.spark,
            lambda: accepted_table.append_new(
                get_valid_messages(batch_df), ["message_id"], received_hours
            ),
            lambda: quarantine_messages(warehouse, batch_df, received_hours),
        )

    accepted_table.create()
    inbox_quarantine_table(warehouse).create()
    return for_each_batch(inbox, warehouse, "ingest_messages", process_batch)


def accepted_messages_table(warehouse: Warehouse) -> TimePartitionedTable:
    """Return the table of messages with all required fields, partitioned by arrival time."""
    path = warehouse.location(ACCEPTED_MESSAGES)
    sort_columns = ["received_at", "message_id"]
    return TimePartitionedTable(
        warehouse.spark, path, INBOX, "received_at", sort_columns
    )


def maintain_customers(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Merge a stream of customer changes into the customer table.

    Change batches must arrive in order and must not be split across micro-batches. Only the
    latest micro-batch is ever replayed, and reapplying it is idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        apply_change_batches(warehouse, batch_df)

    return for_each_batch(changes, warehouse, "maintain_customers", process_batch)
