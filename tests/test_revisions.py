"""Tests that revisions write few files regardless of hours affected and are invalidated per hour."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    customer,
    make_customers_df,
    list_data_files,
    make_event,
    make_events_df,
    get_shuffle_keys,
    values,
)
from wearmart.operators.enrich import build_mart
from wearmart.periods import ALL_TIME, Period
from wearmart.plans.maintenance import backfill
from wearmart.schemas import DEVICE_KEY


@pytest.mark.parametrize("day", ["2024-01-01", "1969-12-31"])
def test_overwriting_hour_invalidates_only_its_revisions(spark, warehouse, day):
    mart = warehouse.mart
    customers_df = make_customers_df(spark, [customer(name="built")])
    events_df = make_events_df(
        spark, [make_event(f"{day} {hour}:30") for hour in (10, 11, 12)]
    )

    def revise_client_name(name, period):
        mart.revise(mart.read().withColumn("crm_client_name", lit(name)), period)

    def get_names_by_hour():
        return dict(values(mart.read(), F.hour("period_start"), "crm_client_name"))

    backfill(mart, events_df, customers_df)
    base_files = list_data_files(mart.path)
    revise_client_name("revised", ALL_TIME)
    files_after_revision = list_data_files(mart.path)
    assert len(files_after_revision - base_files) == 1

    backfill(mart, events_df, customers_df, Period.hour(f"{day} 10:00"))
    mart.clear(Period.hour(f"{day} 11:00"))
    assert get_names_by_hour() == {10: "built", 12: "revised"}
    assert files_after_revision < list_data_files(mart.path)

    revise_client_name("revised again", Period.hour(f"{day} 10:00"))
    assert len(mart.settle()) == 2
    assert get_names_by_hour() == {10: "revised again", 12: "revised"}
    assert not any("revision_no=" in file for file in mart.read().inputFiles())


def test_multiple_revisions_share_one_shuffle_with_device_key_join(
    spark, warehouse, split_hot_keys
):
    def make_user_events(users):
        return make_events_df(spark, [make_event("2024-01-01", user) for user in users])

    mart = warehouse.mart
    customers_df = make_customers_df(spark, [customer(user) for user in "abcd"])
    backfill(mart, make_user_events("abc"), customers_df)
    mart.revise(build_mart(make_user_events("aaabbd"), customers_df), ALL_TIME)
    mart.revise(build_mart(make_user_events("aa"), customers_df), ALL_TIME)
    joined_df = mart.read().join(customers_df, DEVICE_KEY)
    assert get_shuffle_keys(joined_df) == [DEVICE_KEY, DEVICE_KEY]
    counts = values(joined_df, "user_id", "telemetry_events_count")
    assert counts == [("a", 2), ("b", 2), ("c", 1), ("d", 1)]

    many_customers_df = make_customers_df(
        spark, [customer(f"u{i}") for i in range(300)]
    )
    assert get_shuffle_keys(mart.read_pairs(many_customers_df)) == [
        DEVICE_KEY,
        DEVICE_KEY,
    ]
