"""Tests for Period and HourSet."""

from datetime import timedelta

import pytest

from tests.support import to_datetime, make_event, make_events_df, values
from wearmart.periods import ALL_TIME, HOUR, HourSet, Period, to_utc


@pytest.mark.parametrize(
    "text",
    [
        "2024-03-01 00:00",
        "2024-03-01T00:00:00Z",
        "2024-03-01T05:30+05:30",
        "2024-02-29 19:00-05:00",
    ],
)
def test_bounds_are_normalized_to_naive_utc(text):
    assert to_utc(text) == to_datetime("2024-03-01")


@pytest.mark.parametrize("text", ["", "yesterday", "2024-02-30", "2024-03-01 25:00"])
def test_rejects_unparseable_bounds(text):
    with pytest.raises(ValueError):
        Period.between(text)


@pytest.mark.parametrize(
    ("period", "whole_hours", "clock_hour"),
    [
        (Period.hour("2024-03-01 00:00"), True, True),
        (Period.hour("2024-03-01T06:00+05:30"), False, False),
        (Period.between("2024-03-01 00:00", "2024-03-01 02:00"), True, False),
        (Period.between("2024-03-01 01:00", "2024-03-01 00:00"), False, False),
        (ALL_TIME, True, False),
    ],
)
def test_hour_alignment(period, whole_hours, clock_hour):
    assert (period.is_whole_hours, period.is_clock_hour) == (whole_hours, clock_hour)


def test_period_includes_start_and_excludes_end(spark):
    times = ["09:59:59.999999", "10:00", "10:59:59.999999", "11:00"]
    events_df = make_events_df(
        spark, [make_event(f"2024-01-01 {time}", user=time) for time in times]
    )
    filtered_df = events_df.filter(Period.hour("2024-01-01 10:00").holds("event_ts"))
    assert values(filtered_df, "user_id") == times[1:3]


@pytest.mark.parametrize(
    "offsets", [[], [5], [0, 1, 2, 50, 51], [1, 3, 5], range(0, 120, 3)]
)
def test_hour_set_matches_exact_hours_regardless_of_gaps(spark, offsets):
    start = to_datetime("2024-03-08")
    half_hour = timedelta(minutes=30)
    events_df = make_events_df(
        spark, [make_event(start + i * HOUR + half_hour) for i in range(120)]
    )
    hours = HourSet(tuple(start + i * HOUR for i in offsets))
    for input_df in (events_df, events_df.filter(hours.may_hold("event_ts"))):
        assert HourSet.of(input_df.filter(hours.holds("event_ts")), "event_ts") == hours
