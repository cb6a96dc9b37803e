"""Tests for the hourly rollup and its enrichment against manually calculated results."""

import pytest

from tests.support import (
    to_datetime,
    customer,
    make_customers_df,
    make_event,
    make_events_df,
    values,
)
from wearmart.operators.customers import get_latest_versions
from wearmart.operators.enrich import LEGACY_NULL_TEXT, build_mart
from wearmart.operators.frames import create_literal_df, union_all
from wearmart.operators.intake import generate_events, assign_seed_event_counts
from wearmart.operators.rollup import rollup_hours, rollup_period
from wearmart.periods import Period
from wearmart.schemas import (
    CRM_COLUMNS,
    CUSTOMER_STAGING,
    HOURLY_KEY,
    MART,
    METRIC_COLUMNS,
    DEVICE_KEY,
)

JANUARY = to_datetime("2024-01-31 23:00")
FEBRUARY = to_datetime("2024-02-01 00:00")

EVENTS = [
    make_event("2024-01-31 23:00:00", "a", "p1", "movement", 10.0, 1.0, 14),
    make_event("2024-01-31 23:30:00", "a", "p1", "error", None, 3.0, 15),
    make_event("2024-01-31 23:59:59.999999", "a", "p1", "Movement", 20.0, None, None),
    make_event("2024-02-01 00:00:00", "a", "p1", "other"),
    make_event("2024-01-31 23:10:00", "a", "p2", "movement", 5.0, 2.0, 0),
    make_event("2024-01-31 23:20:00", "b", "p1", "error", 7.0, 4.0, 100),
]

# Synthetic customer records.
STAGED_CUSTOMERS = [
    (1, *customer("a", "p1", "First", "a@example.com", "DE", "2024-01-02")),
    (2, *customer("a", "p1", "O'Neil, Sam", "a@example.com", "IE", "2024-01-02")),
    (3, *customer("a", "p1", "Stale", "a@example.com", "FR", "2024-01-01")),
    (1, *customer("b", "p1", "Саша")),
    (1, *customer("c", "p1", "Idle", "c@example.com", "US")),
]


@pytest.fixture
def customers(spark):
    return get_latest_versions(
        create_literal_df(spark, STAGED_CUSTOMERS, CUSTOMER_STAGING)
    )


def test_build_mart_across_month_boundary(spark, customers):
    mart_df = build_mart(make_events_df(spark, EVENTS), customers)
    assert mart_df.columns == MART.names
    assert values(mart_df, *HOURLY_KEY, *CRM_COLUMNS, *METRIC_COLUMNS) == [
        (
            JANUARY,
            "a",
            "p1",
            "O'Neil, Sam",
            "a@example.com",
            "IE",
            3,
            1,
            15.0,
            2.0,
            1,
            1,
        ),
        (JANUARY, "a", "p2", "", "", "", 1, 1, 5.0, 2.0, 0, 1),
        (JANUARY, "b", "p1", "Саша", "", "", 1, 0, 7.0, 4.0, 1, 0),
        (
            FEBRUARY,
            "a",
            "p1",
            "O'Neil, Sam",
            "a@example.com",
            "IE",
            1,
            0,
            0.0,
            0.0,
            0,
            0,
        ),
    ]


def test_legacy_null_text_applies_only_to_matched_customers(spark, customers):
    mart_df = build_mart(make_events_df(spark, EVENTS[4:]), customers, LEGACY_NULL_TEXT)
    assert values(mart_df, *CRM_COLUMNS) == [("", "", ""), ("Саша", "None", "None")]


def test_full_rollup_matches_union_of_single_hour_rollups(spark):
    events_df = make_events_df(spark, EVENTS)
    per_hour_df = union_all(
        *(rollup_period(events_df, Period.hour(start)) for start in (JANUARY, FEBRUARY))
    )
    assert sorted(per_hour_df.collect()) == sorted(rollup_hours(events_df).collect())


def test_low_battery_threshold_is_configurable(spark):
    usage_df = rollup_hours(make_events_df(spark, EVENTS[:3]), low_battery=16)
    assert values(usage_df, "battery_low_events") == [2]


def test_rollup_period_requires_both_bounds(spark):
    with pytest.raises(ValueError, match="both bounds"):
        rollup_period(make_events_df(spark, EVENTS), Period(start=JANUARY))


def test_union_all_preserves_duplicates(spark):
    events_df = make_events_df(spark, EVENTS)
    assert union_all(
        events_df, events_df.select(events_df.columns[::-1]), events_df
    ).count() == 3 * len(EVENTS)


def test_generated_events_roll_up_to_expected_metrics(spark):
    devices_df = assign_seed_event_counts(
        make_customers_df(spark, [customer(device=d) for d in ("p1", "p2", "p3")])
    )
    usage_df = rollup_hours(
        generate_events(devices_df, to_datetime("2024-01-01 12:00"))
    )
    rows = values(usage_df, *DEVICE_KEY, "period_start", *METRIC_COLUMNS)
    assert [(device, start.hour, *metrics) for _, device, start, *metrics in rows] == [
        pytest.approx(("p1", 10, 60, 19, 59.5, 13.0, 4, 0)),
        pytest.approx(("p1", 11, 60, 19, 59.5, 12.966667, 3, 0)),
        pytest.approx(("p2", 10, 30, 10, 58.166667, 13.166667, 2, 0)),
        pytest.approx(("p2", 11, 60, 19, 59.5, 12.966667, 3, 0)),
        pytest.approx(("p3", 11, 60, 19, 59.5, 12.966667, 3, 0)),
    ]
