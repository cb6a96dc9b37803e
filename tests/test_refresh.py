"""Tests for the hourly refresh job: reruns, retries and run locking."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    InMemorySources,
    to_datetime,
    customer,
    list_data_files,
    make_event,
    values,
)
from wearmart.operators.frames import create_literal_df
from wearmart.periods import Period
from wearmart.plans.attempts import RetryPolicy, RunInProgress, exclusive_run
from wearmart.plans.customers import restore_staging
from wearmart.plans.maintenance import backfill
from wearmart.plans.refresh import LOADS_PER_COMPACTION, refresh_hour, stage_customers
from wearmart.rules import Rules
from wearmart.schemas import CUSTOMER_STAGING
from wearmart.sources.warehouse import MART, Warehouse

JANUARY = Period.hour("2024-01-31 23:00")
FEBRUARY = Period.hour("2024-02-01 00:00")
NO_DELAY_RETRY = RetryPolicy(delay=timedelta(0))


@pytest.fixture
def sources(spark):
    events = [
        make_event("2024-01-31 23:10"),
        make_event("2024-01-31 23:20", "b"),
        make_event("2024-02-01 00:00"),
    ]
    return InMemorySources(
        spark, events, [customer("a", name="Ann"), customer("b", name="Bo")]
    )


def mart(warehouse):
    columns = ["period_start", "crm_client_name", "telemetry_events_count"]
    return [
        (start.month, *rest) for start, *rest in values(warehouse.mart.read(), *columns)
    ]


def test_rerun_counts_late_events_exactly_once(warehouse, sources):
    refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)
    sources.event_rows.append(make_event("2024-01-31 23:45"))
    for _ in range(2):
        refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)
        assert mart(warehouse) == [(1, "Ann", 2), (1, "Bo", 1)]


def test_refresh_preserves_files_and_customer_names_of_other_hours(warehouse, sources):
    refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)
    january_files = list_data_files(warehouse.mart.path)
    sources.customer_rows = [customer("a", name="Anna")]
    refresh_hour(warehouse, sources, FEBRUARY, NO_DELAY_RETRY)
    assert mart(warehouse) == [(1, "Ann", 1), (1, "Bo", 1), (2, "Anna", 1)]

    sources.event_rows.pop()
    refresh_hour(warehouse, sources, FEBRUARY, NO_DELAY_RETRY)
    assert mart(warehouse) == [(1, "Ann", 1), (1, "Bo", 1)]
    assert warehouse.telemetry_staging.read(FEBRUARY).isEmpty()
    assert january_files <= list_data_files(warehouse.mart.path)


def test_deleted_customers_still_match_and_empty_source_adds_no_load(
    warehouse, sources
):
    stage_customers(warehouse, sources.customers())
    sources.customer_rows = []
    refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)
    assert mart(warehouse) == [(1, "Ann", 1), (1, "Bo", 1)]
    assert values(warehouse.customer_staging.read(), "load_id") == [1, 1]


def test_daily_staging_compaction_retains_all_customers(spark, warehouse, sources):
    previous_loads = [
        (load_id, *customer("gone")) for load_id in range(1, LOADS_PER_COMPACTION)
    ]
    restore_staging(
        warehouse, create_literal_df(spark, previous_loads, CUSTOMER_STAGING)
    )
    refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)
    assert values(warehouse.customer_staging.read(), "user_id") == ["a", "b", "gone"]


def test_previous_month_is_compacted_after_late_arrival_window(warehouse, sources):
    for hour in (JANUARY, Period.hour("2024-02-07 00:00")):
        refresh_hour(warehouse, sources, hour, NO_DELAY_RETRY)
    assert mart(warehouse) == [(1, "Ann", 1), (1, "Bo", 1)]
    (file,) = warehouse.mart.read(users=["a"]).inputFiles()
    assert "user_bucket" in file


def test_business_rules_are_applied_to_stored_mart(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), rules=Rules(null_text="None", low_battery=30)
    )
    events = [
        make_event(hour.start, user, battery=20)
        for hour in (JANUARY, FEBRUARY)
        for user in "ab"
    ]
    sources = InMemorySources(spark, events, [customer("a")])
    refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)
    backfill(warehouse.mart, sources.events(FEBRUARY), sources.customers(), FEBRUARY)
    stored_rows = values(
        warehouse.mart.read(), "user_id", "crm_email", "battery_low_events"
    )
    assert stored_rows == [("a", "None", 1)] * 2 + [("b", "", 1)] * 2


def test_retry_overwrites_partial_write(warehouse, sources, monkeypatch):
    def fail_after_partial_write(df, hour):
        monkeypatch.undo()
        warehouse.mart.replace(df.filter("user_id = 'a'"), hour)
        raise InterruptedError

    monkeypatch.setattr(warehouse.mart, "replace", fail_after_partial_write)
    refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)
    assert mart(warehouse) == [(1, "Ann", 1), (1, "Bo", 1)]


def test_run_aborts_before_mart_write_after_three_failed_attempts(warehouse, sources):
    attempts = []

    def raise_connection_error():
        attempts.append(1)
        raise ConnectionError

    sources.customers = raise_connection_error
    with pytest.raises(ConnectionError):
        refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)
    assert len(attempts) == 3 and mart(warehouse) == []
    assert not any(Path(warehouse.location("_running")).iterdir())


def test_concurrent_run_is_rejected(warehouse, sources):
    with exclusive_run(warehouse), pytest.raises(RunInProgress):
        refresh_hour(warehouse, sources, JANUARY, NO_DELAY_RETRY)


def test_active_run_holds_lock_beyond_lease_duration(warehouse):
    lease = timedelta(seconds=2)
    with exclusive_run(warehouse, lease):
        time.sleep(2.5)
        with pytest.raises(RunInProgress), exclusive_run(warehouse, lease):
            pass


def test_stale_run_marker_expires_but_is_not_deleted(warehouse):
    marker = Path(warehouse.location("_running")) / "run-killed"
    marker.parent.mkdir(parents=True)
    marker.touch()
    os.utime(marker, (0, time.time() - 120))
    with exclusive_run(warehouse, lease=timedelta(minutes=1)):
        assert marker.exists()


@pytest.mark.parametrize(
    "window",
    [Period.hour("2024-01-31 23:30"), Period(JANUARY.start, FEBRUARY.end), Period()],
)
def test_refresh_requires_a_single_clock_hour(warehouse, sources, window):
    with pytest.raises(ValueError, match="clock hours"):
        refresh_hour(warehouse, sources, window, NO_DELAY_RETRY)


def test_table_location_can_be_overridden(spark, sources, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "root"), locations={MART: str(tmp_path / "served")}
    )
    refresh_hour(warehouse, sources, FEBRUARY, NO_DELAY_RETRY)
    assert values(spark.read.parquet(str(tmp_path / "served")), "period_start") == [
        to_datetime("2024-02-01")
    ]
