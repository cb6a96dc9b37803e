"""Tests for customer upserts and snapshot compaction. All customers are fictional."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.support import to_datetime, customer, make_customers_df, values
from wearmart.operators.frames import create_literal_df
from wearmart.periods import to_utc
from wearmart.plans import customers
from wearmart.plans.refresh import stage_customers
from wearmart.schemas import CUSTOMER_CHANGES, CUSTOMERS

RECEIVED_AT = to_datetime("2024-03-11 08:00")


def test_upsert_overwrites_existing_row_even_with_older_updated_at(spark, warehouse):
    first_batch = [
        customer("a", email="a@example.com", updated="2024-02-01"),
        customer("b"),
    ]
    second_batch = [customer("a", name="Anna", updated="2023-01-01"), customer("c")]
    for batch in (first_batch, second_batch):
        customers.upsert_customers(warehouse, make_customers_df(spark, batch))
    assert values(warehouse.customers.read(), *CUSTOMERS.names) == [
        second_batch[0],
        first_batch[1],
        second_batch[1],
    ]


def test_missing_updated_at_defaults_to_current_utc_time(spark, warehouse):
    customers.upsert_customers(
        warehouse, make_customers_df(spark, [customer()]).drop("updated_at")
    )
    (updated_at,) = values(warehouse.customers.read(), "updated_at")
    assert abs(to_utc(datetime.now(UTC)) - updated_at) < timedelta(minutes=10)


@pytest.mark.parametrize(
    "batch", [[customer(), customer()], [customer("b"), customer(name=None)]]
)
def test_invalid_batch_writes_nothing(spark, warehouse, batch):
    changes_df = create_literal_df(
        spark, [(0, 0, RECEIVED_AT, *row) for row in batch], CUSTOMER_CHANGES
    )
    with pytest.raises(ValueError):
        customers.upsert_customers(warehouse, changes_df)
    assert warehouse.customers.version() is None


def test_rejected_batches_are_recorded_once_with_reason(spark, warehouse):
    changes = [
        (1, customer("a", name="Kept", updated=None)),
        (2, customer("a", name="Lost with its batch")),
        (2, customer(None)),
        (3, customer("b")),
        (3, customer("b")),
    ]
    rows = [
        (i, batch_id, RECEIVED_AT, *record)
        for i, (batch_id, record) in enumerate(changes)
    ]
    for _ in range(2):
        customers.apply_change_batches(
            warehouse, create_literal_df(spark, rows, CUSTOMER_CHANGES)
        )
        assert values(warehouse.customers.read(), "client_name", "updated_at") == [
            ("Kept", RECEIVED_AT)
        ]
        rejected_rows = values(
            customers.rejected_changes_table(warehouse).read(), "batch_id", "reason"
        )
        assert (
            rejected_rows
            == [(2, "missing_required_value")] * 2 + [(3, "repeated_key")] * 2
        )


def test_compacting_after_each_load_keeps_the_latest_versions(spark, warehouse):
    loads = [
        [customer("a", name="First", updated="2024-01-02"), customer("gone")],
        [customer("a", name="Same time", updated="2024-01-02")],
        [customer("a", name="Older", updated="2024-01-01")],
    ]
    for load in loads:
        stage_customers(warehouse, make_customers_df(spark, load))
        latest_rows = values(
            customers.get_latest_staged_customers(warehouse), "load_id", "client_name"
        )
        customers.compact_staging(warehouse)
        assert (
            values(warehouse.customer_staging.read(), "load_id", "client_name")
            == latest_rows
        )
    assert latest_rows == [(1, "Ann"), (2, "Same time")]
