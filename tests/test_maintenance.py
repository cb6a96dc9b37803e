"""Tests that mart maintenance jobs modify only the affected data and are idempotent."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, year

from tests.support import (
    to_datetime,
    customer,
    make_customers_df,
    list_data_files,
    make_event,
    make_events_df,
    values,
)
from wearmart.operators.frames import create_literal_df
from wearmart.operators.quality import reconcile_mart
from wearmart.periods import ALL_TIME, HourSet, Period
from wearmart.plans import maintenance
from wearmart.plans.customers import compact_staging, copy_customers, upsert_customers
from wearmart.plans.erasure import (
    ERASURE_REPORT_TABLE,
    IncompleteErasure,
    erase_departed_users,
)
from wearmart.plans.intake import copy_events
from wearmart.plans.refresh import stage_customers, stage_telemetry
from wearmart.plans.reporting import (
    fetch_document,
    publish_all_reports,
    publish_documents,
    read_report,
)
from wearmart.plans.summaries import refresh_daily_mart
from wearmart.schemas import REFRESH_RUNS
from wearmart.sources.tables import Table

NINE, TEN, ELEVEN = (to_datetime(f"2024-01-31 {hour:02d}:00") for hour in (9, 10, 11))
EVENTS = [
    make_event(NINE, "a", signal=1.0),
    make_event(NINE, "a", signal=2.0),
    make_event(NINE, "b"),
    make_event(TEN, "b"),
    make_event(ELEVEN, "a"),
]


@pytest.fixture
def events(spark):
    return make_events_df(spark, EVENTS)


@pytest.fixture
def customers(spark):
    return make_customers_df(
        spark, [customer("a", name="Ann"), customer("b", name="Bo")]
    )


@pytest.fixture
def mart(warehouse, events, customers):
    maintenance.backfill(warehouse.mart, events, customers, Period(start=NINE))
    return warehouse.mart


def get_rewritten_hours(mart, files_before):
    """Return the hours of day whose partition files differ from ``files_before``."""
    changed_files = list_data_files(mart.path) ^ files_before
    return sorted(
        {int(re.search(r"period_hour=\d+(\d\d)/", file)[1]) for file in changed_files}
    )


def test_backfill_is_idempotent(mart, events, customers):
    rows_before = sorted(mart.read().collect())
    maintenance.backfill(mart, events, customers)
    assert sorted(mart.read().collect()) == rows_before


def test_backfill_clears_hours_with_no_remaining_events(mart, events, customers):
    maintenance.backfill(
        mart, events.filter("user_id = 'a'"), customers, Period(start=TEN)
    )
    assert values(mart.read(), "period_start", "user_id") == [
        (NINE, "a"),
        (NINE, "b"),
        (ELEVEN, "a"),
    ]


def test_backfill_rejects_partial_hours(warehouse, events, customers):
    with pytest.raises(ValueError, match="whole clock hours"):
        maintenance.backfill(
            warehouse.mart, events, customers, Period.between("2024-01-31 09:30")
        )


def test_late_event_repair_recomputes_averages_from_raw_events(
    spark, mart, events, customers
):
    files_before = list_data_files(mart.path)
    late_df = make_events_df(spark, [make_event(NINE, "a", signal=9.0)])
    for _ in range(2):
        assert maintenance.repair_late_hours(
            mart, events, late_df, customers
        ) == HourSet((NINE,))
        repaired_df = mart.read(Period.hour(NINE))
        assert values(repaired_df, "user_id", "avg_signal_level") == [
            ("a", 4.0),
            ("b", 0.0),
        ]
    assert get_rewritten_hours(mart, files_before) == [9]


def test_catch_up_skips_completed_hours(spark, mart, events, customers):
    run_log = [
        (1, TEN, "2024-01-31T12:00:00+03:00", "2024-01-31 10:00:00", "success"),
        (2, ELEVEN, "2024-01-31 10:00:00", "2024-01-31 11:00:00", "failed"),
        (3, ELEVEN, "2024-01-31 10:00:00", "2024-01-31 12:00:00", "success"),
    ]
    files_before = list_data_files(mart.path)
    missed_hours = maintenance.catch_up(
        mart, events, customers, create_literal_df(spark, run_log, REFRESH_RUNS)
    )
    assert missed_hours == HourSet((TEN, ELEVEN))
    assert get_rewritten_hours(mart, files_before) == [10, 11]


def test_catch_up_can_be_limited_to_recent_hours(spark, warehouse, events, customers):
    empty_runs_df = create_literal_df(spark, [], REFRESH_RUNS)
    maintenance.catch_up(
        warehouse.mart, events, customers, empty_runs_df, Period(start=ELEVEN)
    )
    assert values(warehouse.mart.read(), "period_start") == [ELEVEN]


def test_restatement_updates_only_customer_attributes_and_is_idempotent(spark, mart):
    files_before = list_data_files(mart.path)
    renamed_df = make_customers_df(spark, [customer("b", name="bo")])
    assert values(maintenance.restate_customers(mart, renamed_df), "period_start") == [
        NINE,
        TEN,
    ]
    assert values(mart.read(), "crm_client_name", "telemetry_events_count") == [
        ("Ann", 1),
        ("Ann", 2),
        ("bo", 1),
        ("bo", 1),
    ]
    assert get_rewritten_hours(mart, files_before) == [9, 10]
    assert maintenance.restate_customers(mart, renamed_df).isEmpty()


def test_delete_window_requires_both_bounds_to_match(mart):
    files_before = list_data_files(mart.path)
    for window in (Period(NINE, ELEVEN), Period.hour("2024-01-31 20:00"), Period()):
        maintenance.delete_window(mart, window)
    assert list_data_files(mart.path) == files_before
    maintenance.delete_window(mart, Period(NINE, TEN))
    assert values(mart.read(), "period_start") == [TEN, ELEVEN]


def test_compaction_merges_files_without_changing_reports(warehouse, mart):
    files_before = list_data_files(mart.path)
    report_before = read_report(warehouse, "a").collect()
    maintenance.compact_months(mart)
    assert len(
        read_report(warehouse, "a").inputFiles()
    ) == 1 and files_before < list_data_files(mart.path)
    assert read_report(warehouse, "a").collect() == report_before


def test_late_event_repair_handles_min_and_max_timestamps(
    spark, mart, events, customers
):
    late_df = make_events_df(
        spark,
        [make_event("9999-12-31 23:59:59"), make_event("0001-01-01"), make_event(NINE)],
    )
    maintenance.repair_late_hours(mart, events, late_df, customers)
    counts = values(
        mart.read(users="a"), year("period_start"), "telemetry_events_count"
    )
    assert counts == [(1, 1), (2024, 1), (2024, 3), (9999, 1)]


def test_reconciliation_detects_missing_duplicate_and_extra_rows(mart, events):
    assert values(reconcile_mart(mart.read(), events), "consistent") == [True] * 3
    corrupted_df = mart.read(Period(start=TEN)).union(mart.read(Period.hour(TEN)))
    result_df = reconcile_mart(corrupted_df, events.filter(F.hour("event_ts") < 11))
    assert sorted(map(tuple, result_df.collect())) == [
        (NINE, 3, 0, 2, 0, 2, 0, False),
        (TEN, 1, 2, 1, 2, 0, 1, False),
        (ELEVEN, 0, 1, 0, 1, 0, 0, False),
    ]


def test_daily_mart_refreshes_only_requested_whole_days(
    spark, warehouse, events, customers
):
    refresh_daily_mart(
        warehouse, make_events_df(spark, [make_event("2024-01-30"), *EVENTS]), customers
    )
    day = Period.between("2024-01-31", "2024-02-01")
    daily_mart = refresh_daily_mart(
        warehouse, events.filter("user_id = 'b'"), customers, day
    )
    assert values(daily_mart.read(), dayofmonth("event_day"), "user_id") == [
        (30, "a"),
        (31, "b"),
    ]
    with pytest.raises(ValueError, match="whole days"):
        refresh_daily_mart(warehouse, events, customers, Period.hour(NINE))


@pytest.fixture
def remaining(warehouse, mart, events, customers):
    """Populate the warehouse with both users and return the customers excluding user b."""
    copy_events(warehouse, events)
    stage_telemetry(warehouse, events, Period.hour(NINE))
    stage_customers(warehouse, customers)
    compact_staging(warehouse)
    return customers.filter("user_id = 'a'")


def read_stored_users(spark, warehouse):
    files = map(str, Path(warehouse.root).rglob("*.parquet"))
    reader = spark.read.schema("user_id string").option("recursiveFileLookup", "true")
    stored_df = reader.parquet(
        *(file for file in files if f"/{ERASURE_REPORT_TABLE}/" not in file)
    )
    return values(stored_df.distinct(), "user_id")


def test_erasure_removes_user_from_all_files_and_preserves_others(
    spark, warehouse, remaining
):
    files_before = list_data_files(warehouse.mart.path)
    assert erase_departed_users(warehouse, remaining).collect() == [("b", 2, 1, 2)]
    assert read_stored_users(spark, warehouse) == ["a"]
    assert values(warehouse.events.read(), "event_id") == [
        row[0] for row in EVENTS if row[2] == "a"
    ]
    assert get_rewritten_hours(warehouse.mart, files_before) == [9, 10]


def test_incomplete_erasure_raises_and_completes_on_rerun(
    spark, warehouse, remaining, monkeypatch
):
    original_erase = Table.erase

    def erase_except_mart(table, users, located_rows):
        if table.path != warehouse.mart.path:
            original_erase(table, users, located_rows)

    monkeypatch.setattr(Table, "erase", erase_except_mart)
    with pytest.raises(IncompleteErasure):
        erase_departed_users(warehouse, remaining)
    monkeypatch.undo()
    assert erase_departed_users(warehouse, remaining).collect() == [("b", 2, 1, 2)]
    assert read_stored_users(spark, warehouse) == ["a"]
    assert erase_departed_users(warehouse, remaining).isEmpty()


def test_erasure_covers_documents_and_old_versions(
    spark, warehouse, customers, remaining
):
    maintenance.compact_months(warehouse.mart)
    upsert_customers(warehouse, customers)
    copy_customers(warehouse, remaining)
    publish_all_reports(warehouse)
    publish_documents(warehouse, customers, "json")
    assert erase_departed_users(warehouse, remaining).collect() == [("b", 2, 1, 2)]
    assert read_stored_users(spark, warehouse) == ["a"]
    assert [fetch_document(warehouse, user, "json").count() for user in "ab"] == [1, 0]


def test_erasure_rerun_covers_superseded_staging(
    spark, warehouse, remaining, monkeypatch
):
    original_erase = Table.erase
    superseded_table = warehouse.customer_staging.all_versions()[0]

    def fail_on_superseded_table(table, users, located_rows):
        if table.path == superseded_table.path:
            raise InterruptedError
        original_erase(table, users, located_rows)

    monkeypatch.setattr(Table, "erase", fail_on_superseded_table)
    with pytest.raises(InterruptedError):
        erase_departed_users(warehouse, remaining)
    monkeypatch.undo()
    erase_departed_users(warehouse, remaining)
    assert read_stored_users(spark, warehouse) == ["a"]


@pytest.mark.parametrize("folds", [0, 2])
def test_erasure_report_reuses_located_rows(warehouse, remaining, written, folds):
    for period in [ALL_TIME, Period.between("2024-01-01", "2024-02-01")][:folds]:
        maintenance.compact_months(warehouse.mart, period)
    assert erase_departed_users(warehouse, remaining).collect() == [("b", 2, 1, 2)]
    (report_df,) = (
        df for df in written["table_part=0"] if "mart_rows_removed" in df.columns
    )
    assert not any(warehouse.mart.path in file for file in report_df.inputFiles())
    # One write each for events, telemetry staging, the two customer staging versions and the
    # mart's hourly data, plus one per compaction.
    assert len(written["located-users"]) == 5 + folds


@pytest.mark.parametrize(("change", "current_rows"), [("delete", 1), ("revise", 2)])
def test_erasure_report_counts_only_current_mart_rows(
    warehouse, remaining, change, current_rows
):
    mart = warehouse.mart
    maintenance.compact_months(mart)
    if change == "delete":
        maintenance.delete_window(mart, Period.hour(TEN))
    else:
        mart.revise(mart.read(), ALL_TIME)
    assert erase_departed_users(warehouse, remaining).collect() == [
        ("b", 2, 1, current_rows)
    ]
