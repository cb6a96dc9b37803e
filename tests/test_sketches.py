"""Tests that sketch estimates match exact results within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta

from pyspark.sql.functions import col, floor, lit, sqrt, when

from tests.support import run_sql
from wearmart.operators.sketches import find_heavy_hitters
from wearmart.queries.sql_parts import EVENTS_WITH_COUNTRY
from wearmart.queries.usage import (
    approx_active_users,
    approx_heavy_senders,
    approx_signal_percentiles,
)
from wearmart.schemas import DEVICE_KEY
from wearmart.sources.files import FileSources


def test_active_users(spark, data_dir):
    exact = run_sql(
        "SELECT event_ts::DATE AS day, list(user_id) AS users FROM telemetry_events GROUP BY ALL",
        data_dir,
    )
    users_by_day = {row["day"]: row["users"] for row in exact.to_pylist()}
    estimates = approx_active_users(spark, data_dir).collect()
    assert sorted(row.event_day for row in estimates) == sorted(users_by_day)
    for day, event_count, daily_estimate, weekly_estimate in estimates:
        weekly_users = {
            user
            for days_ago in range(7)
            for user in users_by_day.get(day - timedelta(days_ago), [])
        }
        assert event_count == len(users_by_day[day])
        for estimate, exact_count in (
            (daily_estimate, len(set(users_by_day[day]))),
            (weekly_estimate, len(weekly_users)),
        ):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_signal_percentiles(spark, data_dir):
    exact = run_sql(
        f"""SELECT country, event_ts::DATE AS day,
            list(signal_level ORDER BY signal_level) AS levels
        FROM {EVENTS_WITH_COUNTRY} WHERE isfinite(signal_level) GROUP BY ALL""",
        data_dir,
    )
    levels_by_group = {
        (row["country"], row["day"]): row["levels"] for row in exact.to_pylist()
    }
    estimates = approx_signal_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(levels_by_group)
    for country, day, count, *quantiles in estimates:
        levels = levels_by_group[country, day]
        assert count == len(levels) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            assert (
                levels[min_rank - 1]
                <= estimate
                <= levels[math.ceil((probability + 0.01) * count) - 1]
            )


def assert_heavy_hitters(heavy_hitters_df, events_df):
    counts = Counter(
        {
            tuple(row[:2]): row[2]
            for row in events_df.groupBy(*DEVICE_KEY).count().collect()
        }
    )
    total = counts.total()
    estimates = {tuple(row[:2]): row for row in heavy_hitters_df.collect()}
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for key, row in estimates.items():
        assert row.total_events == total and counts[key] >= 0.001 * total
        assert abs(row.estimated_events - counts[key]) <= 0.001 * total


def test_heavy_senders(spark, data_dir):
    assert_heavy_hitters(
        approx_heavy_senders(spark, data_dir), FileSources(spark, data_dir).events()
    )


def test_heavy_senders_when_key_cardinality_exceeds_sketch_capacity(spark):
    # A long tail of 60,000 low-volume users, plus 400 whose counts span both thresholds.
    user_id_col = when(col("id") % 2 == 0, -col("id") % 120_000).otherwise(
        floor(sqrt("id") / 1.5)
    )
    events_df = spark.range(0, 360_000, 1, 5).select(
        user_id_col.cast("string").alias("user_id"), lit("p").alias("prosthesis_id")
    )
    assert_heavy_hitters(find_heavy_hitters(events_df), events_df)
