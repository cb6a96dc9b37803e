"""Tests for sensor smoothing, trends and dropout detection against reference calculations."""

import random
from itertools import accumulate

import pytest

from tests.support import to_datetime, make_event, make_events_df, values
from wearmart.operators.sensors import (
    detect_dropouts,
    compute_noise_trends,
    compute_signal_baselines,
)
from wearmart.periods import HOUR

START = to_datetime("2024-01-01")


@pytest.mark.parametrize("weight", [0.01, 0.2, 0.9])
def test_baseline_matches_ewma_over_long_history(spark, weight):
    rng = random.Random(0)
    # The spike takes thousands of hours to decay, so truncating old terms would change the result.
    levels = [50.0, 1e250] + [rng.uniform(1, 100) for _ in range(4000)]
    events_df = make_events_df(
        spark,
        [make_event(START + 3 * i * HOUR, signal=v) for i, v in enumerate(levels)],
    )
    actual = values(
        compute_signal_baselines(events_df, weight), "period_start", "baseline"
    )
    expected = accumulate(
        levels, lambda baseline, level: weight * level + (1 - weight) * baseline
    )
    assert [baseline for _, baseline in actual] == pytest.approx(
        list(expected), rel=1e-10
    )


def test_trend_requires_twenty_readings_spanning_one_day(spark):
    def make_series(user, hours, noise_fn):
        return [
            make_event(START + hour * HOUR, user, noise=noise_fn(hour))
            for hour in hours
        ]

    rows = (
        make_series("rising", [*range(19), 24], lambda hour: 5 + hour / 12)
        + make_series("flat", range(30), lambda hour: 0.1)
        + make_series("too few", range(0, 38, 2), float)
        + make_series("too short", range(24), float)
        + make_series("reset clock", range(-30, 0), float)
    )
    trends = values(
        compute_noise_trends(make_events_df(spark, rows)), "user_id", "slope_per_day"
    )
    assert trends == [("flat", 0.0), ("rising", pytest.approx(2.0))]


def test_dropout_spans_idle_hours_and_ends_on_non_null_reading(spark):
    def make_hour_events(hour_offset, signal, count):
        return [
            make_event(START + hour_offset * HOUR, signal=signal, noise=1.0, battery=50)
        ] * count

    rows = (
        make_hour_events(0, None, 3)
        + make_hour_events(9, None, 2)
        + make_hour_events(10, 0.0, 1)
        + make_hour_events(10, None, 9)
    )
    rows += (
        make_hour_events(11, None, 4)
        + make_hour_events(12, 7.0, 1)
        + make_hour_events(13, None, 5)
    )
    assert sorted(detect_dropouts(make_events_df(spark, rows)).collect()) == [
        ("a", "p1", "signal_level", START, START + 9 * HOUR, 2, 5, False, True),
        (
            "a",
            "p1",
            "signal_level",
            START + 11 * HOUR,
            START + 11 * HOUR,
            1,
            4,
            False,
            False,
        ),
        (
            "a",
            "p1",
            "signal_level",
            START + 13 * HOUR,
            START + 13 * HOUR,
            1,
            5,
            True,
            True,
        ),
    ]
