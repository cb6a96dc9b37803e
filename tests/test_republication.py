"""Tests for document republishing: updates, withdrawals and recovery from interrupted runs."""

import json
from dataclasses import replace

import pytest

from tests.support import (
    customer,
    make_customers_df,
    list_data_files,
    make_event,
    make_events_df,
    values,
)
from wearmart.plans.maintenance import backfill, roll_forward
from wearmart.plans.reporting import (
    fetch_document,
    publish_documents,
    republish_documents,
)
from wearmart.session import SHUFFLE_PARTITIONS, clone_session
from wearmart.sources.tables import Table, VersionedTable

DOCUMENTS = "report_documents_json"
RETAINED_USERS = ["active", "idle", "renamed", "same"]


@pytest.fixture
def republish(spark, warehouse):
    """Publish documents, update the mart and return a callable that republishes in a separate session."""
    rows = [
        make_event("2024-01-01 09:00", user)
        for user in ("active", "gone", "renamed", "same")
    ]
    initial_customers_df = make_customers_df(
        spark, [customer(user) for user in [*RETAINED_USERS, "gone", ""]]
    )
    backfill(warehouse.mart, make_events_df(spark, rows), initial_customers_df)
    publish_documents(warehouse, initial_customers_df, "json")

    names = dict.fromkeys([*RETAINED_USERS, "new"], "Ann") | {"renamed": "Anna"}
    updated_customers_df = make_customers_df(
        spark, [customer(user, name=name) for user, name in names.items()]
    )
    next_day_events_df = make_events_df(spark, [make_event("2024-01-02", "active")])
    roll_forward(warehouse.mart, next_day_events_df, updated_customers_df, "2024-01-02")
    cloned_session = clone_session(spark, {SHUFFLE_PARTITIONS: "3"})
    return lambda: republish_documents(
        replace(warehouse, spark=cloned_session), updated_customers_df, "json"
    )


def read_stored_users(warehouse):
    reader = warehouse.spark.read.option("recursiveFileLookup", "true")
    return set(values(reader.parquet(warehouse.location(DOCUMENTS)), "user_id"))


def get_served_name(warehouse, user_id):
    (document,) = fetch_document(warehouse, user_id, "json").collect()
    return json.loads(document.body)["items"][0]["crm_client_name"]


def test_republish_updates_documents_and_is_idempotent(warehouse, republish):
    assert dict(values(republish(), "user_id", "action")) == {
        "active": "replaced",
        "gone": "withdrawn",
        "idle": "kept",
        "new": "added",
        "renamed": "replaced",
        "same": "kept",
    }
    assert get_served_name(warehouse, "renamed") == "Anna"
    assert read_stored_users(warehouse) == {*RETAINED_USERS, "new"}

    files_before_rerun = list_data_files(warehouse.location(DOCUMENTS))
    assert values(republish(), "action") == ["kept"] * 5
    assert list_data_files(warehouse.location(DOCUMENTS)) == files_before_rerun


@pytest.mark.parametrize(
    ("owner", "step", "name"),
    [(VersionedTable, "adopt", "Ann"), (Table, "erase", "Anna")],
)
def test_interrupted_republish_leaves_documents_intact_and_recovers_on_rerun(
    warehouse, republish, monkeypatch, owner, step, name
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, raise_interrupted)
        republish()
    assert get_served_name(warehouse, "renamed") == name

    republish()
    assert get_served_name(warehouse, "renamed") == "Anna"
    assert read_stored_users(warehouse) == {*RETAINED_USERS, "new"}
